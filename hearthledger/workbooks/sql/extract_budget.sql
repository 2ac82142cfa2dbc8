-- uses: sheet_rows current_books
WITH lines AS (
    SELECT *, unnest(range(8, 20) || range(23, 41))::INT AS row_no
    FROM current_books
    SEMI JOIN (FROM sheet_cells WHERE sheet = 'Forecast') USING (household_id, book_no)
)
SELECT household_id, book_no, year, month, if(row_no < 20, 'R', 'C') AS side, row_no,
    p.cell[1].text AS account, coalesce(p.cell[month + 1].amount, 0) AS plan,
    coalesce(a.cell[month + 1].amount, 0) AS actual
FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM lines)
LEFT JOIN (FROM sheet_rows WHERE sheet = 'Forecast') p USING (household_id, book_no, row_no)
LEFT JOIN (FROM sheet_rows WHERE sheet = 'Report') a USING (household_id, book_no, row_no)
