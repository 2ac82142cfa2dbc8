-- uses: closes
SELECT stock_id, b_date, close,
    if(count(*) OVER days >= 50, avg(close) OVER (days ROWS 49 PRECEDING), NULL) AS mean_50,
    if(count(*) OVER days >= 200, avg(close) OVER (days ROWS 199 PRECEDING), NULL) AS mean_200,
    min(close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS low_52w,
    max(close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS high_52w,
    CASE WHEN count(log_return) OVER days >= 20
        THEN stddev_samp(log_return) OVER (days ROWS 19 PRECEDING) END AS volatility_20
FROM closes
WINDOW days AS (PARTITION BY stock_id ORDER BY b_date)
