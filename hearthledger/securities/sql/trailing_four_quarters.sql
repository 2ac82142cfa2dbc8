-- uses: report_quarters
SELECT r.*, sum(profit)::BIGINT AS profit_last_4q, sum(income)::BIGINT AS revenue_last_4q
FROM (
    SELECT stock_id, report_date, max(quarter_date) AS last_reported_quarter
    FROM report_quarters GROUP BY ALL
) r
JOIN report_quarters q ON q.stock_id = r.stock_id AND quarter_date <= last_reported_quarter
    AND quarter_date > last_reported_quarter - INTERVAL 1 YEAR
GROUP BY ALL
