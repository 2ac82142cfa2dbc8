-- uses: stock_analysis
SELECT a.*, market_id, (dy * 10000) / nullif((pe * 100)::HUGEINT * (pb * 100)::HUGEINT, 0) AS value,
    ln(if(value > 0, value, NULL)) AS score,
    b_date = (SELECT max(b_date) FROM st_price) AS is_current
FROM stock_analysis a LEFT JOIN stock USING (stock_id)
