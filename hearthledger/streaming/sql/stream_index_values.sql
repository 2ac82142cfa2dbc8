-- uses: index_lines
SELECT DISTINCT ON (market_id, obs_day) market_id, obs_day, obs_value, fetch_id
FROM index_lines
WHERE obs_value IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, row_no DESC
