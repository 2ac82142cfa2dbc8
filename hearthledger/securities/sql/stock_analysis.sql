-- uses: quote_returns attach_latest_report trailing_four_quarters
SELECT b_date, q.stock_id, price, ticker, shares, report_currency, exchange_rate,
    last_report_publish_date, assets, equity, last_reported_quarter,
    profit_last_4q, revenue_last_4q,
    try_cast(round(profit_last_4q::HUGEINT * exchange_rate) AS BIGINT) AS profit_last_4q_czk,
    try_cast(round(revenue_last_4q::HUGEINT * exchange_rate) AS BIGINT) AS revenue_last_4q_czk,
    try_cast(round(assets::HUGEINT * exchange_rate) AS BIGINT) AS assets_czk,
    try_cast(round(equity::HUGEINT * exchange_rate) AS BIGINT) AS equity_czk,
    try_cast(assets_czk::HUGEINT - equity_czk AS BIGINT) AS debt_czk,
    try_cast(round(debt_czk::HUGEINT * 1000 // nullif(equity_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS debt_percent,
    try_cast(round(profit_last_4q::HUGEINT * 100000 // nullif(equity, 0) * 0.00001, 4)
        AS DECIMAL(18,4)) AS roe,
    try_cast(round(profit_last_4q::HUGEINT * 100000 // nullif(revenue_last_4q, 0) * 0.00001, 4)
        AS DECIMAL(18,4)) AS npm,
    try_cast(round(capitalisation // nullif(profit_last_4q_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS pe,
    try_cast(round(capitalisation // nullif(equity_czk, 0) * 0.001, 2) AS DECIMAL(18,2)) AS pb,
    try_cast(round(capitalisation // nullif(revenue_last_4q_czk, 0) * 0.001, 2)
        AS DECIMAL(18,2)) AS ps,
    dividends_total_netto_czk, change_percent, change_percent_pa, dy
FROM (SELECT *, (price * 1000)::HUGEINT * nullif(shares, 0) AS capitalisation FROM quote_returns) q
LEFT JOIN (SELECT DISTINCT * FROM attach_latest_report) USING (stock_id, b_date)
LEFT JOIN trailing_four_quarters t
    ON t.stock_id = q.stock_id AND t.report_date = last_report_publish_date
