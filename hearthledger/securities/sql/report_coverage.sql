-- uses: report_quarters
WITH expected AS (
    SELECT stock_id, unnest(generate_series(min(q.quarter_date), max(q.quarter_date),
        INTERVAL 3 MONTH))::DATE AS quarter_date
    FROM report_quarters q GROUP BY stock_id
)
SELECT stock_id, quarter_date, count(report_date) AS reports,
    count(DISTINCT periods_per_year * 10 + period_number)::INT AS distinct_periods,
    if(reports = 0, 'gap', 'overlap') AS problem
FROM expected LEFT JOIN report_quarters USING (stock_id, quarter_date)
GROUP BY stock_id, quarter_date
HAVING reports <> 1
