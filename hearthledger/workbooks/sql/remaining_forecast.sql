-- uses: extract_budget
SELECT household_id, concat_ws('_', year, month, side, row_no, 'F') AS entry_id,
    make_date(year, month, 1) AS t_date, account,
    if(side = 'C', actual - plan, plan - actual) AS amount
FROM extract_budget
WHERE account IS NOT NULL AND t_date >= DATE '2016-06-01' AND plan > actual
