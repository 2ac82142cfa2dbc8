-- uses: page_rows
-- The first published price of every code and finished day.
SELECT cells[2] AS code, b_date, first(prices[4] ORDER BY fetched_at, fetch_id, position) AS price
FROM page_rows
WHERE feed = 'daily_quotes' AND len(cells) >= 4 AND b_date < DATE '2016-06-15'
GROUP BY ALL
