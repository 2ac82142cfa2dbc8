-- uses: known_quotes
WITH days AS (
    SELECT stock_id, b_date, cents::BIGINT AS cents, score,
        coalesce(sum(dividend_netto_czk) FILTER (record_day < b_date), 0)::DECIMAL(18,2) AS before,
        coalesce(sum(dividend_netto_czk) FILTER (record_day <= b_date), 0)::DECIMAL(18,2) AS so_far
    FROM known_quotes LEFT JOIN st_dividends USING (stock_id)
    GROUP BY ALL
), returns AS (
    -- From buying on each day to each later one, in hundredths a year.
    SELECT stock_id, run.b_date, past.score,
        (run.cents + 100 * round(run.so_far - past.before)::BIGINT - past.cents) * 1000
            // nullif(past.cents, 0) AS thousandths,
        (thousandths + 5 * sign(thousandths)) // 10 * 10
            // (year(run.b_date) - year(past.b_date) + 1) AS yearly_thousandths,
        (yearly_thousandths + 5 * sign(yearly_thousandths)) // 10 AS yearly
    FROM days run JOIN days past USING (stock_id)
    WHERE past.b_date <= run.b_date AND past.score IS NOT NULL
), levels AS (
    SELECT stock_id, b_date, trunc(100 * min(score) FILTER (yearly <= 20))::BIGINT AS buy,
        trunc(100 * max(score) FILTER (yearly >= 0))::BIGINT AS sell
    FROM returns GROUP BY ALL
)
SELECT q.* EXCLUDE (market_id, cents, value, score),
    (buy * 0.01)::DECIMAL(18,2) AS buy_when_under,
    (trunc(100 * score)::BIGINT * 0.01)::DECIMAL(18,2) AS current,
    (sell * 0.01)::DECIMAL(18,2) AS sell_when_over,
    round(
        (sell + buy - 2 * trunc(100 * score)::BIGINT) * 1000 // nullif(sell - buy, 0) * 0.001, 2
    )::DECIMAL(18,2) AS ratio
FROM known_quotes q LEFT JOIN levels USING (stock_id, b_date)
