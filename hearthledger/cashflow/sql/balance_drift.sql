WITH known AS (
    SELECT household_id, b_date, max(balance) AS balance
    FROM tr_balance WHERE b_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT k.*, p.b_date AS previous_date, (p.balance + (
        SELECT coalesce(sum(amount), 0) FROM tr_transaction t
        WHERE t.household_id = k.household_id AND version_code = 1
            AND t_date >= p.b_date AND t_date < k.b_date
    ))::BIGINT AS expected
    FROM known k ASOF JOIN known p ON p.household_id = k.household_id AND k.b_date > p.b_date
)
SELECT *, balance - expected AS unexplained FROM steps
