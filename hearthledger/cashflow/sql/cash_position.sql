-- uses: latest_balance
SELECT household_id, 'cash' AS asset, (anchor_balance + (
    SELECT sum(amount) FROM tr_transaction t
    WHERE t.household_id = a.household_id AND version_code = 1 AND t_date >= anchor_date
))::BIGINT AS value
FROM latest_balance a
