-- uses: holdings_value stock_signals
SELECT h.*, round(
    value::HUGEINT * 100000 // nullif(sum(value) OVER (PARTITION BY household_id), 0) * 0.00001, 4
)::DECIMAL(18,4) AS weight, ratio
FROM holdings_value h LEFT JOIN stock_signals USING (ticker)
