-- uses: cashflow_by_month
SELECT household_id, year,
    sum(cashflow)::BIGINT AS cashflow, sum(revenues)::BIGINT AS revenues,
    sum(costs)::BIGINT AS costs, sum(job)::BIGINT AS job, sum(passive)::BIGINT AS passive,
    sum(rest)::BIGINT AS rest, sum(needs)::BIGINT AS needs, sum(wants)::BIGINT AS wants,
    sum(savings)::BIGINT AS savings
FROM cashflow_by_month
GROUP BY ALL
