-- uses: balance_by_month
SELECT household_id, min(balance_eop) AS lowest_balance,
    first(t_date ORDER BY balance_eop, t_date) AS lowest_date,
    last(balance_eop ORDER BY t_date) AS final_balance,
    min(if(balance_eop < 0, t_date, NULL)) AS first_negative
FROM balance_by_month
WHERE t_date >= DATE '2016-06-01'
GROUP BY household_id
