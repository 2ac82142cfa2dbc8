-- The last export of every tab whose file name gives a household and a year.
SELECT DISTINCT ON (file_name) fetch_id,
    try_cast(split_part(file_name, '-', 2) AS BIGINT) AS household_id,
    try_cast(split_part(file_name, '-', 3)[:4] AS INT) AS year
FROM feed_docs
WHERE feed = 'tab_csv' AND regexp_full_match(file_name, 'book-[1-9]\d*-\d{4}/[^/]*\.csv')
    AND household_id IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC
