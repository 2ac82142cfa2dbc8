-- Ledger entries of a known version and account, with the names of their codes.
SELECT t.*, a.account_name AS account, a.category_code,
    year(t.t_date)::INT AS year, month(t.t_date)::INT AS month,
    date_trunc('month', t.t_date)::DATE AS month_start,
    if(a.category_code <= 3, 'Revenue', 'Cost') AS type,
    ['Job', 'Passive', 'Rest', 'Needs', 'Savings', 'Wants'][a.category_code] AS category,
    ['Reality', 'Forecast'][t.version_code] AS version
FROM tr_transaction t
JOIN tr_account a USING (account_id)
WHERE t.version_code IN (1, 2) AND a.category_code BETWEEN 1 AND 6
