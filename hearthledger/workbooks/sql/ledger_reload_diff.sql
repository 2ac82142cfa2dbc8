-- uses: extract_transactions
WITH stored AS (
    SELECT t.*, account_name AS account
    FROM tr_transaction t LEFT JOIN tr_account USING (account_id)
    WHERE version_code = 1 AND EXISTS (
        FROM extract_transactions n
        WHERE n.household_id = t.household_id AND year(n.t_date) = year(t.t_date)
    )
)
SELECT household_id, entry_id,
    CASE WHEN o.amount IS NULL THEN 'insert' WHEN n.amount IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.account AS old_account, n.account AS new_account, o.amount AS old_amount,
    n.amount AS new_amount
FROM stored o FULL JOIN extract_transactions n USING (household_id, entry_id)
WHERE (o.t_date = n.t_date AND o.account = n.account AND o.amount = n.amount
    AND coalesce(o.note, '') = n.note) IS NOT TRUE
