-- uses: extract_fx_rates
SELECT b_date, currency, price
FROM extract_fx_rates
WHERE b_date > (SELECT coalesce(max(b_date), DATE '2006-12-31') FROM exchange_rate)
    AND b_date < DATE '2016-06-15'
