-- uses: sheet_rows dated_books
SELECT household_id, make_date(year, 1, 1) AS b_date,
    first(coalesce(cell[11].amount, 0) ORDER BY book_no DESC, row_no) AS balance
FROM sheet_rows JOIN dated_books USING (household_id, book_no)
WHERE sheet = 'Metrics' AND row_no >= 2 AND cell[10].text = 'Balance BOY'
GROUP BY ALL
