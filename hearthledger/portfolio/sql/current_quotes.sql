SELECT DISTINCT ON (stock_id) stock_id, b_date, price
FROM st_price
WHERE price > 0 AND b_date IS NOT NULL
ORDER BY b_date DESC, price DESC
