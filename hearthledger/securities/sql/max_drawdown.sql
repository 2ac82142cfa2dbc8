-- uses: closes
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY stock_id ORDER BY b_date) AS peak,
        1 - (close * 100) / (peak * 100) AS fall
    FROM closes
)
SELECT stock_id, t.fall AS drawdown,
    max(c.b_date) FILTER (c.b_date <= t.b_date AND c.close = t.peak) AS peak_day,
    t.b_date AS trough_day,
    min(c.b_date) FILTER (c.b_date > t.b_date AND c.close >= t.peak) AS recovery_day
FROM (SELECT DISTINCT ON (stock_id) * FROM falls ORDER BY fall DESC, b_date) t
JOIN closes c USING (stock_id)
GROUP BY ALL
