-- uses: named_entries
WITH monthly AS (
    SELECT household_id, month_start, category_code, sum(amount) AS amount
    FROM named_entries WHERE version_code = 1 AND t_date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT household_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS day
    FROM monthly GROUP BY household_id
), spans AS (
    SELECT m.household_id, m.day, count(DISTINCT e.month_start)::INT AS active_months,
        sum(if(category_code <= 3, amount, 0))::BIGINT AS revenues,
        [-sum(if(category_code = 4, amount, 0)), -sum(if(category_code = 5, amount, 0)),
            -sum(if(category_code = 6, amount, 0))] AS spent
    FROM months m
    LEFT JOIN monthly e ON e.household_id = m.household_id
        AND e.month_start BETWEEN m.day - INTERVAL 11 MONTH AND m.day
    GROUP BY ALL
), shares AS (
    SELECT *, [
        round(s * 100000 // if(revenues > 0, revenues, NULL) * 0.00001, 4) FOR s IN spent
    ] AS share
    FROM spans
)
SELECT household_id, day AS month_start, active_months, revenues,
    share[1]::DECIMAL(18,4) AS needs_share, share[2]::DECIMAL(18,4) AS savings_share,
    share[3]::DECIMAL(18,4) AS wants_share
FROM shares
