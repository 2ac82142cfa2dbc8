WITH valid AS (
    SELECT *, 4 // periods_per_year AS span, unnest(range(4)) AS quarter
    FROM st_report
    WHERE periods_per_year IN (1, 2, 4) AND period_year BETWEEN 1900 AND 2099
)
SELECT stock_id, report_date, periods_per_year, period_number,
    make_date(period_year, 3 * quarter + 1, 1) AS quarter_date,
    round(income::HUGEINT * 10 // span * 0.1)::BIGINT AS income,
    round(profit::HUGEINT * 10 // span * 0.1)::BIGINT AS profit
FROM valid
WHERE quarter // span + 1 = period_number
