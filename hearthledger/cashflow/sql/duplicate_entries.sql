SELECT household_id, account_id, t_date, amount, note, count(*) AS entries,
    (sum(amount) - amount)::BIGINT AS excess
FROM tr_transaction
WHERE version_code = 1 AND t_date IS NOT NULL AND amount <> 0 AND note <> ''
GROUP BY household_id, account_id, t_date, amount, note
HAVING count(*) > 1
