-- uses: sheet_rows current_books
WITH blocks AS (
    SELECT *, unnest(['R', 'C']) AS side, unnest([1, 5]) AS first_column,
        list_position(
            ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
            sheet
        ) AS month
    FROM sheet_rows JOIN current_books USING (household_id, book_no)
)
SELECT household_id, concat_ws('_', year, month, side, row_no) AS entry_id,
    make_date(year, month, 1) AS t_date, side, cell[first_column].text AS account,
    if(side = 'C', -1, 1) * coalesce(cell[first_column + 1].amount, 0) AS amount,
    coalesce(cell[first_column + 2].text, '') AS note
FROM blocks
WHERE month IS NOT NULL AND row_no >= 2 AND account IS NOT NULL
QUALIFY row_no = 1 + row_number() OVER (
    PARTITION BY household_id, year, month, side ORDER BY row_no
)
