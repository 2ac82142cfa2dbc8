-- uses: sheet_rows merged_stocks
WITH labelled AS (
    SELECT *, nullif(regexp_extract(cell[1].text, '^(19|20)\d\d(H[12]|Q[1-4])?$'), '') AS period
    FROM sheet_rows
    WHERE book_no = 0 AND row_no >= 2 AND cell[1] IS NOT NULL
        AND sheet IN (SELECT ticker FROM merged_stocks)
)
SELECT household_id, sheet AS ticker, row_no, period[:4]::INT AS period_year,
    CASE period[5] WHEN '' THEN 1 WHEN 'H' THEN 2 WHEN 'Q' THEN 4 END AS periods_per_year,
    (period || '_1')[6]::INT AS period_number,
    (make_date(period_year, 1, 1) + to_months(12 // periods_per_year * period_number))::DATE
        AS report_date,
    try_cast(cell[2].number AS BIGINT) AS income, try_cast(cell[3].number AS BIGINT) AS profit,
    try_cast(cell[4].number AS BIGINT) AS assets, try_cast(cell[5].number AS BIGINT) AS equity,
    list_count([period_year, income, profit, assets, equity]) = 5 AS accepted
FROM labelled
