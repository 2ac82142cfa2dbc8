-- uses: named_entries
SELECT household_id, year, month,
    sum(amount)::BIGINT AS cashflow,
    sum(if(type = 'Revenue', amount, NULL))::BIGINT AS revenues,
    sum(if(type = 'Cost', amount, NULL))::BIGINT AS costs,
    sum(if(category = 'Job', amount, 0))::BIGINT AS job,
    sum(if(category = 'Passive', amount, 0))::BIGINT AS passive,
    sum(if(category = 'Rest', amount, 0))::BIGINT AS rest,
    sum(if(category = 'Needs', amount, 0))::BIGINT AS needs,
    sum(if(category = 'Wants', amount, 0))::BIGINT AS wants,
    sum(if(category = 'Savings', amount, 0))::BIGINT AS savings
FROM named_entries
WHERE t_date IS NOT NULL
GROUP BY ALL
