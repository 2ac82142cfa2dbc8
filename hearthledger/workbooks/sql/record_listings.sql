-- uses: merged_stocks page_rows
WITH listings AS (
    SELECT DISTINCT ON (code) cells[2] AS code, cells[1] AS name, market_id AS market
    FROM page_rows
    WHERE feed = 'daily_quotes' AND market_id IS NOT NULL AND len(cells) >= 4 AND name <> ''
    ORDER BY b_date DESC, fetched_at DESC, fetch_id DESC, position
), completed AS (
    SELECT stored_id, ticker,
        if(s.company <> '' OR name IS NULL, s.company, name) AS company,
        coalesce(s.market_id, market) AS market_id,
        name IS NOT NULL AND (coalesce(s.company, '') = '' OR s.market_id IS NULL) AS changed
    FROM merged_stocks s LEFT JOIN listings ON code = 'BAA' || ticker
), latest AS (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM feed_docs WHERE feed = 'live_quotes' AND market_id IS NOT NULL GROUP BY market_id
), live AS (
    SELECT ticker, first(prices[3] ORDER BY r.market_id, position) AS live_price
    FROM page_rows r JOIN latest USING (fetch_id) JOIN completed ON company = links
    WHERE len(cells) >= 3 AND company <> ''
    GROUP BY ticker
)
SELECT completed.*, live_price FROM completed LEFT JOIN live USING (ticker)
