WITH known AS (
    SELECT r.*, coalesce((
        SELECT min(published_on) FROM st_publication p
        WHERE p.stock_id = r.stock_id AND p.report_date = r.report_date
            AND p.periods_per_year = r.periods_per_year AND published_on >= r.report_date
    ), report_date + 120) AS known_from
    FROM st_report r
), quarters AS (
    SELECT stock_id, report_date, known_from, make_date(period_year, 3 * quarter + 1, 1) AS day,
        round(income::HUGEINT * 10 // span * 0.1) AS income,
        round(profit::HUGEINT * 10 // span * 0.1) AS profit
    FROM (
        SELECT *, 4 // periods_per_year AS span, unnest(range(4)) AS quarter FROM known
        WHERE periods_per_year IN (1, 2, 4) AND period_year BETWEEN 1900 AND 2099
    )
    WHERE quarter // span + 1 = period_number
), sheets AS (
    SELECT stock_id, d.known_from, report_date, assets, equity
    FROM (SELECT DISTINCT stock_id, known_from FROM known) d JOIN known k USING (stock_id)
    WHERE k.known_from <= d.known_from
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, d.known_from
        ORDER BY report_date DESC, periods_per_year DESC, assets DESC, equity DESC
    ) = 1
), states AS (
    SELECT stock_id, known_from,
        lead(known_from) OVER (PARTITION BY stock_id ORDER BY known_from) AS superseded_on,
        report_date, assets, equity, (
            SELECT max(day) FROM quarters q
            WHERE q.stock_id = s.stock_id AND q.report_date = s.report_date
                AND q.known_from <= s.known_from
        ) AS last_quarter
    FROM sheets s
)
SELECT s.* EXCLUDE (last_quarter),
    sum(profit)::BIGINT AS profit_last_4q, sum(income)::BIGINT AS revenue_last_4q
FROM states s
LEFT JOIN quarters q ON q.stock_id = s.stock_id AND q.known_from <= s.known_from
    AND day <= last_quarter AND day > last_quarter - INTERVAL 1 YEAR
GROUP BY ALL
