-- uses: return_correlation
WITH RECURSIVE edges AS (
    SELECT unnest([stock_a, stock_b]) AS source, unnest([stock_b, stock_a]) AS target
    FROM return_correlation WHERE correlation >= 0.5
), reachable AS (
    SELECT stock_id, stock_id AS other FROM stock
    UNION
    SELECT stock_id, target FROM reachable JOIN edges ON source = other
)
SELECT stock_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE source = stock_id) AS links
FROM reachable
GROUP BY stock_id
