-- uses: named_entries
SELECT household_id, month_start, category_code, count(*) AS entries,
    sum(if(version_code = 1, amount, 0))::BIGINT AS reality,
    sum(if(version_code = 2, amount, 0))::BIGINT AS forecast
FROM named_entries
WHERE t_date IS NOT NULL
GROUP BY ALL
