-- uses: combine_ledger merged_accounts
WITH incoming AS (
    SELECT e.* EXCLUDE (account_name), max(account_id) AS account_id
    FROM combine_ledger e
    JOIN merged_accounts USING (household_id, account_name)
    GROUP BY ALL
)
FROM tr_transaction t
ANTI JOIN incoming n ON n.household_id = t.household_id AND year(n.t_date) = year(t.t_date)
ANTI JOIN incoming i ON i.household_id = t.household_id AND i.entry_id = t.entry_id
UNION ALL BY NAME
FROM incoming
