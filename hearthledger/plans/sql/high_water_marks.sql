WITH stored (table_name, day) AS (
    SELECT 'tr_transaction', t_date FROM tr_transaction
    UNION ALL SELECT 'tr_account', NULL FROM tr_account
    UNION ALL SELECT 'tr_balance', b_date FROM tr_balance
    UNION ALL SELECT 'stock', NULL FROM stock
    UNION ALL SELECT 'st_price', b_date FROM st_price
    UNION ALL SELECT 'st_trades', buy_date FROM st_trades
    UNION ALL SELECT 'st_dividends', record_day FROM st_dividends
    UNION ALL SELECT 'st_report', report_date FROM st_report
    UNION ALL SELECT 'exchange_rate', b_date FROM exchange_rate
    UNION ALL SELECT series, obs_day FROM macro_series WHERE series IN ('px', 'gdp')
), copied AS (
    SELECT unnest([
        'tr_transaction', 'tr_account', 'tr_balance', 'stock', 'st_price', 'st_trades',
        'st_dividends', 'st_report', 'exchange_rate', 'px', 'gdp'
    ]) AS table_name
)
SELECT copied.table_name, count(stored.table_name) AS row_count, min(day) AS first_day,
    max(day) AS last_day
FROM copied LEFT JOIN stored USING (table_name)
GROUP BY ALL
