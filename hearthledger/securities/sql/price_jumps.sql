-- uses: closes
SELECT stock_id, b_date, close, lag(b_date) OVER days AS previous_day,
    lag(close) OVER days AS previous_close,
    (lead(close) OVER days BETWEEN 0.9 * previous_close AND 1.1 * previous_close) IS TRUE
        AS reverted
FROM closes
WINDOW days AS (PARTITION BY stock_id ORDER BY b_date)
QUALIFY close >= 1.4 * previous_close OR close <= 0.7 * previous_close
