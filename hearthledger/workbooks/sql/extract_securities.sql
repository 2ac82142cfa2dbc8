-- uses: sheet_rows
SELECT household_id, row_no, cell[1].text AS ticker, cell[14].text AS report_currency,
    try_cast(cell[15].number AS BIGINT) AS shares
FROM sheet_rows
WHERE book_no = 0 AND sheet = 'Analysis' AND row_no >= 2 AND ticker IS NOT NULL
QUALIFY row_no = 1 + row_number() OVER (PARTITION BY household_id ORDER BY row_no)
