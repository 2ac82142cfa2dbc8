-- uses: combine_ledger extract_accounts dated_books last_books
WITH known AS (
    SELECT household_id, account_name FROM tr_account
    UNION
    SELECT household_id, account_name
    FROM extract_accounts JOIN last_books USING (household_id, book_no)
    WHERE category_code IS NOT NULL
), incoming AS (
    SELECT e.*, true AS is_new
    FROM combine_ledger e
    JOIN known USING (household_id, account_name)
    JOIN (FROM dated_books JOIN last_books USING (household_id, book_no)) b
        ON b.household_id = e.household_id AND b.year = year(t_date)
), ledger AS (
    SELECT t.*, false AS is_new FROM tr_transaction t
    ANTI JOIN incoming n ON n.household_id = t.household_id AND year(n.t_date) = year(t.t_date)
    ANTI JOIN incoming i ON i.household_id = t.household_id AND i.entry_id = t.entry_id
    UNION ALL BY NAME
    FROM incoming
)
SELECT household_id, year(t_date)::INT AS year, bool_or(is_new) AS reloaded,
    count(*) FILTER (version_code = 1) AS reality_rows,
    sum(if(version_code = 1, amount, 0))::BIGINT AS reality_total,
    count(*) FILTER (version_code = 2) AS forecast_rows,
    sum(if(version_code = 2, amount, 0))::BIGINT AS forecast_total
FROM ledger
WHERE t_date IS NOT NULL
GROUP BY ALL
