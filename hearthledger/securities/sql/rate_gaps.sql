-- uses: adjust_splits
SELECT b_date, report_currency, count(*) AS quotes
FROM adjust_splits
WHERE b_date IS NOT NULL AND report_currency IS NOT NULL AND exchange_rate IS NULL
GROUP BY ALL
