-- uses: sheet_rows dated_books
SELECT household_id, book_no, row_no, cell[1].text AS account_name, cell[2].text AS category,
    list_position(['Job', 'Passive', 'Rest', 'Needs', 'Savings', 'Wants'], category)::INT
        AS category_code
FROM sheet_rows JOIN dated_books USING (household_id, book_no)
WHERE sheet = 'Metrics' AND (row_no BETWEEN 3 AND 14 OR row_no BETWEEN 18 AND 35)
    AND account_name IS NOT NULL
