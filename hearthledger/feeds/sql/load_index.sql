-- uses: index_lines
SELECT market_id, obs_day, last(obs_value ORDER BY row_no) AS obs_value
FROM index_lines l
WHERE is_latest AND obs_day > coalesce(
    (SELECT max(s.obs_day) FROM macro_series s WHERE series = 'px' AND s.market_id = l.market_id),
    DATE '2007-01-01'
)
GROUP BY ALL
