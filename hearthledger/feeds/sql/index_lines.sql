-- uses: csv_rows
SELECT *,
    try_strptime(regexp_extract(field_1, '^\d\d?\.\d\d?\.(19|20)\d\d$'), '%d.%m.%Y')::DATE
        AS obs_day,
    try_cast(regexp_extract(replace(field_2, ',', ''), '^ *([+-]?\d+(\.\d+)?) *$', 1)
        AS DECIMAL(10,2)) AS obs_value
FROM csv_rows
WHERE feed = 'index_csv' AND obs_day IS NOT NULL
