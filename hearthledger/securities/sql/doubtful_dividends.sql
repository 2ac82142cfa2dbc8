WITH converted AS (
    SELECT *, dividend_brutto * coalesce(exchange_rate, 1) AS gross, gross * (1 - tax_rate) AS net,
        0.01 + 0.01 * abs(coalesce(exchange_rate, 1)) AS slack
    FROM st_dividends
)
SELECT * EXCLUDE (gross, net, slack), round(net, 2)::DECIMAL(18,2) AS expected_netto_czk,
    dividend_netto_czk BETWEEN gross - slack AND gross + slack AS tax_ignored
FROM converted
WHERE dividend_netto_czk NOT BETWEEN net - slack AND net + slack
