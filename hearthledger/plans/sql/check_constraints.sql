SELECT 'tr_transaction' AS table_name, 'key' AS rule,
    count(*) - count(DISTINCT (household_id, entry_id)) AS violations FROM tr_transaction
UNION ALL SELECT 'tr_account', 'key', count(*) - count(DISTINCT (household_id, account_name))
    FROM tr_account
UNION ALL SELECT 'tr_balance', 'key', count(*) - count(DISTINCT (household_id, b_date))
    FROM tr_balance
UNION ALL SELECT 'stock', 'key', count(*) - count(DISTINCT ticker) FROM stock
UNION ALL SELECT 'st_price', 'key', count(*) - count(DISTINCT (stock_id, b_date)) FROM st_price
UNION ALL SELECT 'st_report', 'key', count(*) - count(DISTINCT (stock_id, report_date))
    FROM st_report
UNION ALL SELECT 'exchange_rate', 'key', count(*) - count(DISTINCT (b_date, currency))
    FROM exchange_rate
UNION ALL SELECT 'macro_series', 'key', count(*) - count(DISTINCT (market_id, series, obs_day))
    FROM macro_series
UNION ALL SELECT 'st_price', 'reference', count(*) FROM st_price ANTI JOIN stock USING (stock_id)
UNION ALL SELECT 'st_trades', 'reference', count(*) FROM st_trades ANTI JOIN stock USING (stock_id)
UNION ALL SELECT 'st_dividends', 'reference', count(*)
    FROM st_dividends ANTI JOIN stock USING (stock_id)
UNION ALL SELECT 'st_report', 'reference', count(*) FROM st_report ANTI JOIN stock USING (stock_id)
UNION ALL SELECT 'tr_account', 'reference', count(*)
    FROM tr_account WHERE category_code NOT BETWEEN 1 AND 6
UNION ALL SELECT 'tr_transaction', 'reference', count(*) FROM tr_transaction
    WHERE account_id NOT IN (SELECT account_id FROM tr_account) OR version_code NOT IN (1, 2)
UNION ALL SELECT 'tr_transaction', 'required', count(*) - count(t_date) FROM tr_transaction
UNION ALL SELECT 'tr_balance', 'required', count(*) - count(b_date) FROM tr_balance
UNION ALL SELECT 'st_price', 'required', count(*) - count(b_date) FROM st_price
UNION ALL SELECT 'macro_series', 'required', count(*) - count(obs_value) FROM macro_series
UNION ALL SELECT 'st_trades', 'required', count(sell_date) FROM st_trades WHERE sell_price IS NULL
