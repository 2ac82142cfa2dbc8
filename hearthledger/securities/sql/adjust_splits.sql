-- Here and elsewhere, a quotient is cut one digit beyond its scale in integers and then rounded,
-- because DuckDB would divide decimals as doubles.
WITH quotes AS (
    SELECT p.*, ticker, shares, report_currency, coalesce([
        (split.factor * 10000)::HUGEINT
        FOR split IN splits IF split.factor > 0 AND b_date <= split.last_pre_split_date
    ], []) AS factors
    FROM st_price p LEFT JOIN stock USING (stock_id)
)
SELECT stock_id, q.b_date, ticker, shares, report_currency, q.price AS raw_price,
    round(
        (q.price * 1000)::HUGEINT * ('1' || repeat('0000', len(factors)))::HUGEINT
            // list_reduce(factors || [1], lambda a, b: a * b) * 0.001,
        2
    )::DECIMAL(18,2) AS price,
    e.price AS exchange_rate
FROM quotes q LEFT JOIN exchange_rate e ON e.b_date = q.b_date AND currency = report_currency
