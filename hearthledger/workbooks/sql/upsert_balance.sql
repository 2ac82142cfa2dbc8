-- uses: extract_opening_balance
SELECT *, 'kept' AS action
FROM tr_balance ANTI JOIN extract_opening_balance USING (household_id, b_date)
UNION ALL
SELECT *, 'replaced' FROM extract_opening_balance SEMI JOIN tr_balance USING (household_id, b_date)
UNION ALL
SELECT *, 'inserted' FROM extract_opening_balance ANTI JOIN tr_balance USING (household_id, b_date)
