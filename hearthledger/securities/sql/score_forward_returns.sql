-- uses: scored_quotes
WITH month_ends AS (
    SELECT DISTINCT ON (stock_id, year, month)
        stock_id, year(b_date)::INT AS year, month(b_date) AS month, price, score
    FROM scored_quotes WHERE price > 0 AND b_date IS NOT NULL ORDER BY b_date DESC, price DESC
)
SELECT a.year, floor(a.score)::INT AS score_band, count(*) AS observations,
    count(*) FILTER (b.price > a.price) AS winners, avg(b.price / a.price - 1) AS mean_return
FROM month_ends a
JOIN month_ends b ON b.stock_id = a.stock_id AND b.year = a.year + 1 AND b.month = a.month
WHERE a.score IS NOT NULL
GROUP BY ALL
