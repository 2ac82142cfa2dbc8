-- uses: loaded_ledger merged_accounts upsert_balance merged_stocks
-- uses: load_trades load_dividends load_reports first_listed_prices load_fx_rates
WITH ids AS (SELECT ticker, max(stock_id) AS stock_id FROM merged_stocks GROUP BY ticker),
all_prices AS (
    FROM st_price
    UNION ALL BY NAME
    SELECT stock_id, b_date, price FROM first_listed_prices JOIN ids ON code = 'BAA' || ticker
    WHERE b_date > (SELECT coalesce(max(b_date), DATE '2007-01-01') FROM st_price)
),
all_rates AS (FROM exchange_rate UNION ALL BY NAME FROM load_fx_rates),
-- From here on, the names of the base tables stand for their loaded contents.
tr_transaction AS (FROM loaded_ledger),
tr_account AS (FROM merged_accounts),
tr_balance AS (FROM upsert_balance),
stock AS (FROM merged_stocks),
st_price AS (FROM all_prices),
st_trades AS (FROM load_trades JOIN ids USING (ticker) SELECT * EXCLUDE (ticker) WHERE accepted),
st_dividends AS (FROM load_dividends JOIN ids USING (ticker) WHERE accepted),
st_report AS (FROM load_reports JOIN ids USING (ticker) WHERE accepted),
exchange_rate AS (FROM all_rates)
FROM (${build_marts})
