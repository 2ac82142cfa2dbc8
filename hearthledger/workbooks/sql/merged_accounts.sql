-- uses: extract_accounts
-- The account table after registration. New accounts may have any unused ids; these are examples.
WITH unknown AS (
    SELECT household_id, account_name, first(category_code ORDER BY book_no, row_no DESC) AS code
    FROM extract_accounts ANTI JOIN tr_account USING (household_id, account_name)
    WHERE category_code IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, account_id AS stored_id, household_id, account_name, category_code
FROM tr_account
UNION ALL
SELECT
    (SELECT coalesce(max(account_id), 0) FROM (FROM tr_account UNION BY NAME FROM tr_transaction))
    + row_number() OVER (ORDER BY household_id, account_name), NULL, *
FROM unknown
