-- uses: scored_quotes
SELECT market_id,
    row_number() OVER (PARTITION BY market_id ORDER BY value DESC, stock_id)::INT AS place,
    stock_id, ticker, pe, pb, dy, score, count(*) OVER (PARTITION BY market_id) AS candidates
FROM (SELECT DISTINCT ON (stock_id) * FROM scored_quotes WHERE is_current ORDER BY price DESC)
WHERE market_id IS NOT NULL AND pe > 0 AND pb > 0 AND dy > 0
QUALIFY place <= 10
