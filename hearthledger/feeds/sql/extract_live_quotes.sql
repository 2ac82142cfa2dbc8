-- uses: page_rows
SELECT DISTINCT fetch_id, position, r.market_id, b_date, ticker, prices[3] AS price
FROM page_rows r JOIN stock ON company = links
WHERE feed = 'live_quotes' AND len(cells) >= 3 AND company <> ''
