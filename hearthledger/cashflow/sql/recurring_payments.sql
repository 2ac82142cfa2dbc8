WITH months AS (
    SELECT household_id, account_id, amount, date_trunc('month', t_date)::DATE AS month,
        count(*) AS n
    FROM tr_transaction WHERE version_code = 1 AND t_date IS NOT NULL AND amount <> 0 GROUP BY ALL
), starts AS (
    SELECT m.* FROM months m
    ANTI JOIN months p ON p.household_id = m.household_id AND p.account_id = m.account_id
        AND p.amount = m.amount AND p.month = m.month - INTERVAL 1 MONTH
)
SELECT m.household_id, m.account_id, m.amount, s.month AS first_month, max(m.month) AS last_month,
    count(*)::INT AS months, sum(m.n)::BIGINT AS entries, sum(m.n * m.amount)::BIGINT AS total
FROM months m
ASOF JOIN starts s ON s.household_id = m.household_id AND s.account_id = m.account_id
    AND s.amount = m.amount AND m.month >= s.month
GROUP BY ALL
HAVING count(*) >= 6
