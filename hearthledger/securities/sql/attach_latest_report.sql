WITH sheets AS (
    SELECT DISTINCT ON (stock_id, report_date) *
    FROM st_report ORDER BY periods_per_year DESC, assets DESC, equity DESC
), dated AS (
    SELECT *, (
        SELECT max(r.report_date) FROM st_report r
        WHERE r.stock_id = p.stock_id AND r.report_date <= b_date
    ) AS report_date
    FROM st_price p
)
SELECT stock_id, b_date, report_date AS last_report_publish_date, assets, equity
FROM dated LEFT JOIN sheets USING (stock_id, report_date)
