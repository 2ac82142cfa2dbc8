-- uses: extract_securities extract_live_quotes
WITH latest AS (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM feed_docs WHERE feed = 'live_quotes' AND market_id IS NOT NULL GROUP BY market_id
), prices AS (
    SELECT ticker, first(price ORDER BY market_id, position) AS price
    FROM extract_live_quotes JOIN latest USING (fetch_id) GROUP BY ticker
)
SELECT household_id, row_no, ticker, price FROM extract_securities LEFT JOIN prices USING (ticker)
