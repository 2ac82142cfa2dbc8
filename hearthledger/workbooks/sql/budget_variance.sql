-- uses: extract_budget
WITH months AS (
    SELECT *, (year, month) < (2016, 6) AS closed,
        if(side = 'R', 1, -1) * (actual - plan) AS surplus
    FROM extract_budget WHERE account IS NOT NULL
)
SELECT household_id, year, row_no, side, account,
    sum(if(closed, plan, 0))::BIGINT AS plan_closed,
    sum(if(closed, actual, 0))::BIGINT AS actual_closed,
    sum(if(closed, surplus, 0))::BIGINT AS variance,
    count(*) FILTER (closed AND surplus < 0)::INT AS bad_months,
    sum(CASE WHEN closed THEN actual WHEN (year, month) = (2016, 6) THEN greatest(plan, actual)
             ELSE plan END)::BIGINT AS outlook
FROM months
GROUP BY ALL
