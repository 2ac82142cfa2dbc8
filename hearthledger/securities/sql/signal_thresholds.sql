-- uses: scored_quotes
SELECT ticker, min(score) FILTER (change_percent_pa <= 0.2) AS buy_when_under,
    max(score) FILTER (is_current) AS current,
    max(score) FILTER (change_percent_pa >= 0) AS sell_when_over,
    bool_or(is_current IS TRUE) AS quoted
FROM scored_quotes
WHERE ticker IS NOT NULL
GROUP BY ticker
