SELECT DISTINCT ON (household_id) household_id, b_date AS anchor_date, balance AS anchor_balance
FROM tr_balance
WHERE b_date IS NOT NULL
ORDER BY b_date DESC, balance DESC
