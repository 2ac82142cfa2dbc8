SELECT household_id, stock_id, year(record_day)::INT AS year,
    count(DISTINCT record_day)::INT AS record_days,
    sum(if(record_day <= DATE '2016-06-15', quantity * dividend_netto_czk, 0))::DECIMAL(28,2)
        AS received,
    sum(if(record_day > DATE '2016-06-15', quantity * dividend_netto_czk, 0))::DECIMAL(28,2)
        AS announced
FROM st_trades JOIN st_dividends USING (stock_id)
WHERE buy_date <= record_day AND (sell_date IS NULL OR sell_date > record_day)
GROUP BY ALL
