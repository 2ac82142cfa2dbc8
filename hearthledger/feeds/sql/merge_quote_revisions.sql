-- uses: extract_daily_quotes
WITH winners AS (
    SELECT stock_id, q.b_date,
        first(price ORDER BY fetched_at DESC, fetch_id DESC, position) AS price
    FROM extract_daily_quotes q JOIN feed_docs USING (fetch_id)
    WHERE price > 0 AND q.b_date < DATE '2016-06-15'
    GROUP BY ALL
)
SELECT w.*, max(o.price) AS old_price, count(o.price) AS old_rows,
    CASE WHEN old_rows = 0 THEN 'inserted'
         WHEN old_rows = 1 AND old_price = w.price THEN 'unchanged'
         ELSE 'updated' END AS action
FROM winners w LEFT JOIN st_price o USING (stock_id, b_date)
GROUP BY w.stock_id, w.b_date, w.price
