WITH marks AS (
    SELECT 'daily_quotes' AS feed, coalesce(max(b_date), DATE '2007-01-01') AS mark FROM st_price
    UNION ALL
    SELECT 'fx_rates', coalesce(max(b_date), DATE '2006-12-31') FROM exchange_rate
)
SELECT feed, day,
    if(feed = 'fx_rates', day::VARCHAR, strftime(day, '%d.%m.%Y')) AS request_day, mark,
    (SELECT count(*) FROM feed_docs f WHERE f.feed = d.feed AND b_date = d.day AND body <> '')
        AS documents
FROM (SELECT *, mark + unnest(range(1, DATE '2016-06-15' - mark))::INT AS day FROM marks) d
