-- uses: index_lines
SELECT market_id, fetch_id, row_no AS line_no, obs_day, obs_value FROM index_lines
