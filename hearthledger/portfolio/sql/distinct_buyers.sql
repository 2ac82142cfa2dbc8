SELECT stock_id, year, count(*) FILTER (year(buy_date) = year) AS lots,
    count(DISTINCT household_id) FILTER (year(buy_date) = year) AS buyers,
    count(DISTINCT household_id) FILTER (year(buy_date) <= year) AS buyers_to_date
FROM (SELECT DISTINCT stock_id, year(buy_date)::INT AS year FROM st_trades)
JOIN st_trades USING (stock_id)
GROUP BY stock_id, year
