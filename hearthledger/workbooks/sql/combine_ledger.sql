-- uses: extract_transactions remaining_forecast
SELECT household_id, entry_id, t_date, account AS account_name, amount, note, 1 AS version_code
FROM extract_transactions
UNION ALL
SELECT *, '', 2 FROM remaining_forecast
