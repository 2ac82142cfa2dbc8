-- uses: csv_rows
WITH kept AS (
    SELECT *, regexp_extract(field_2, 'Q([1-4])', 1) AS quarter,
        arg_max(field_1, row_no) OVER (PARTITION BY fetch_id ORDER BY row_no) AS year
    FROM csv_rows WHERE feed = 'gdp_csv' AND quarter <> '' AND field_3 IS NOT NULL
)
SELECT DISTINCT ON (fetch_id, year, quarter) market_id, fetch_id, row_no AS line_no,
    last_day(make_date(year::INT, 3 * quarter::INT, 1)) AS obs_day,
    try_cast(regexp_extract(replace(field_3, ',', ''), '^ *([+-]?\d+(\.\d+)?) *$', 1)
        AS DECIMAL(10,0)) AS obs_value
FROM kept
WHERE regexp_full_match(year, '(19|20)\d\d')
ORDER BY row_no
