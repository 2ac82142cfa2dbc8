WITH announced AS (
    SELECT stock_id, valid_from - 1 AS day, max(split_factor) AS factor
    FROM st_shares WHERE split_factor > 0 GROUP BY ALL
), judged AS (
    SELECT announced.*, CASE
        WHEN ticker IS NULL THEN 'rejected'
        WHEN len([s FOR s IN splits IF s.last_pre_split_date = day AND s.factor > 0]) > 0
            THEN 'known'
        WHEN day + 1 > DATE '2016-06-15' THEN 'pending'
        ELSE 'recorded'
    END AS action
    FROM announced LEFT JOIN stock USING (stock_id)
), extended AS (
    SELECT * REPLACE (list_concat(splits, (
        SELECT list({'last_pre_split_date': day, 'factor': factor})
        FROM judged j WHERE j.stock_id = s.stock_id AND action = 'recorded'
    )) AS splits)
    FROM stock s
), prices AS (
    SELECT stock_id, b_date, price, false AS is_new FROM (${adjust_splits})
    UNION ALL
    SELECT stock_id, b_date, price, true
    FROM (WITH stock AS (FROM extended) FROM (${adjust_splits}))
)
SELECT j.stock_id, day AS last_pre_split_date, factor, action,
    count(*) FILTER (is_new) AS quotes,
    last(price ORDER BY b_date, price) FILTER (NOT is_new) AS old_price,
    last(price ORDER BY b_date, price) FILTER (is_new) AS new_price
FROM judged j LEFT JOIN prices p ON p.stock_id = j.stock_id AND b_date <= day
GROUP BY ALL
