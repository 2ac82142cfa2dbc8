-- uses: named_entries
SELECT household_id, year, depth::INT AS depth,
    if(depth >= 1, e.type, '') AS type,
    if(depth >= 2, e.category, '') AS category,
    if(depth >= 3, e.account, '') AS account,
    count(*) AS entries,
    sum(if(version_code = 1, amount, 0))::BIGINT AS reality,
    sum(if(version_code = 2, amount, 0))::BIGINT AS forecast
FROM (SELECT *, unnest(range(4)) AS depth FROM named_entries WHERE t_date IS NOT NULL) e
GROUP BY ALL
