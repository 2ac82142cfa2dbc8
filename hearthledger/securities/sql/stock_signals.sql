-- uses: signal_thresholds
WITH hundredths AS (
    SELECT ticker, trunc(buy_when_under * 100)::BIGINT AS buy, trunc(current * 100)::BIGINT AS now,
        trunc(sell_when_over * 100)::BIGINT AS sell
    FROM signal_thresholds WHERE quoted
)
SELECT ticker, (buy * 0.01)::DECIMAL(18,2) AS buy_when_under,
    (now * 0.01)::DECIMAL(18,2) AS current, (sell * 0.01)::DECIMAL(18,2) AS sell_when_over,
    round((sell - buy + 2 * (buy - now)) * 1000 // nullif(sell - buy, 0) * 0.001, 2)::DECIMAL(18,2)
        AS ratio
FROM hundredths
WHERE buy IS NOT NULL AND sell IS NOT NULL
