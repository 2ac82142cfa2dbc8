-- uses: extract_live_quotes
SELECT ticker, fetched_at::DATE AS day, hour(fetched_at)::INT AS hour,
    first(price ORDER BY fetched_at, fetch_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY fetched_at, fetch_id) AS close, count(*) AS ticks
FROM (SELECT DISTINCT ON (fetch_id, ticker) * FROM extract_live_quotes ORDER BY position)
JOIN feed_docs USING (fetch_id)
WHERE price > 0
GROUP BY ALL
