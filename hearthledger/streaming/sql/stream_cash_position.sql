-- uses: latest_balance
SELECT household_id, anchor_date, (any_value(anchor_balance) + sum(amount))::BIGINT AS cash,
    count(*) AS entries, max(t_date) AS last_date
FROM tr_transaction JOIN latest_balance USING (household_id)
WHERE version_code = 1 AND t_date >= anchor_date
GROUP BY ALL
