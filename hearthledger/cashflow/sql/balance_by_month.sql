-- uses: latest_balance
WITH flows AS (
    SELECT household_id, t_date, sum(amount)::BIGINT AS cashflow
    FROM tr_transaction WHERE t_date IS NOT NULL GROUP BY ALL
), closing AS (
    SELECT f.*, (any_value(anchor_balance) + sum(if(o.t_date <= f.t_date, o.cashflow, 0))
        - sum(if(o.t_date < anchor_date, o.cashflow, 0)))::BIGINT AS balance_eop
    FROM flows f JOIN latest_balance USING (household_id) JOIN flows o USING (household_id)
    GROUP BY ALL
)
SELECT household_id, t_date, year(t_date)::INT AS year, month(t_date)::INT AS month,
    balance_eop - cashflow AS balance_bop, cashflow, balance_eop
FROM closing
