-- uses: closes
SELECT household_id, day, count(*) AS lots, count(*) - count(close) AS unpriced_lots,
    sum(quantity * buy_price + buy_charge)::DECIMAL(28,2) AS cost,
    coalesce(sum(quantity::HUGEINT * close), 0)::DECIMAL(28,2) AS value
FROM st_trades t
JOIN (SELECT DISTINCT b_date AS day FROM st_price)
    ON day >= buy_date AND day < coalesce(sell_date, 'infinity')
ASOF LEFT JOIN closes c ON c.stock_id = t.stock_id AND day >= c.b_date
GROUP BY ALL
