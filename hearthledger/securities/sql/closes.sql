-- uses: adjust_splits
SELECT stock_id, b_date, max(price) AS close,
    ln((max(price) * 100) / lag(max(price) * 100) OVER (PARTITION BY stock_id ORDER BY b_date))
        AS log_return
FROM adjust_splits
WHERE b_date IS NOT NULL AND price > 0
GROUP BY stock_id, b_date
