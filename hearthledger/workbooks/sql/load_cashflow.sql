-- uses: loaded_ledger merged_accounts
SELECT t.household_id, entry_id, t_date, account_name AS account, amount, note, version_code
FROM loaded_ledger t LEFT JOIN merged_accounts USING (account_id)
