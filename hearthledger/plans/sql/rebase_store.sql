-- uses: stock_analysis change_base_currency
WITH converted AS (
    SELECT stock_id, a.b_date, 'EUR' AS base_currency, q.fine_price AS quote_rate,
        r.fine_price AS report_rate,
        round(a.price::DECIMAL(20,2) * quote_rate, 6)::DECIMAL(22,6) AS price,
        try_cast(round(assets::HUGEINT * report_rate) AS BIGINT) AS assets_base,
        try_cast(round(equity::HUGEINT * report_rate) AS BIGINT) AS equity_base,
        try_cast(round(profit_last_4q::HUGEINT * report_rate) AS BIGINT) AS profit_last_4q_base,
        try_cast(round(revenue_last_4q::HUGEINT * report_rate) AS BIGINT) AS revenue_last_4q_base,
        shares, dy, change_percent_pa
    FROM stock_analysis a
    LEFT JOIN change_base_currency q ON q.b_date = a.b_date AND q.currency = 'CZK'
    LEFT JOIN change_base_currency r ON r.b_date = a.b_date AND r.currency = report_currency
)
SELECT * EXCLUDE (shares, dy, change_percent_pa, capitalisation),
    try_cast(round(capitalisation // nullif(profit_last_4q_base, 0) * 0.000001, 2)
        AS DECIMAL(18,2)) AS pe,
    try_cast(round(capitalisation // nullif(equity_base, 0) * 0.000001, 2) AS DECIMAL(18,2)) AS pb,
    try_cast(round(capitalisation // nullif(revenue_last_4q_base, 0) * 0.000001, 2)
        AS DECIMAL(18,2)) AS ps,
    dy, change_percent_pa
FROM (SELECT *, (price * 1000000)::HUGEINT * nullif(shares, 0) AS capitalisation FROM converted)
