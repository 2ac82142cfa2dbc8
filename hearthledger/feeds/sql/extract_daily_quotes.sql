-- uses: page_rows
SELECT fetch_id, position, r.market_id, max(stock_id) AS stock_id, b_date, prices[4] AS price
FROM page_rows r JOIN stock ON cells[2] = 'BAA' || ticker
WHERE feed = 'daily_quotes' AND len(cells) >= 4
GROUP BY ALL
