WITH days AS (
    SELECT DISTINCT b_date AS day FROM st_price WHERE b_date IS NOT NULL
), quoted AS (
    SELECT DISTINCT stock_id, b_date FROM st_price WHERE price > 0 AND b_date IS NOT NULL
)
SELECT s.stock_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS gap_days,
    max(day) = (SELECT max(day) FROM days) AS ongoing
FROM (SELECT stock_id, min(b_date) AS listed FROM quoted GROUP BY ALL) s
JOIN days ON day > listed
ASOF JOIN quoted q ON q.stock_id = s.stock_id AND day >= q.b_date
WHERE day > q.b_date
GROUP BY s.stock_id, q.b_date
