-- uses: cash_position holdings_value
FROM cash_position
UNION
SELECT household_id, ticker, value FROM holdings_value
