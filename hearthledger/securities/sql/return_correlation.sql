-- uses: closes
WITH returns AS (
    SELECT stock_id, market_id, b_date, log_return AS r
    FROM closes JOIN stock USING (stock_id) WHERE log_return IS NOT NULL
)
SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, market_id, count(*) AS shared_days,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM returns a JOIN returns b USING (market_id, b_date)
WHERE a.stock_id < b.stock_id
GROUP BY ALL
HAVING count(*) >= 60
