-- uses: exported_tabs dated_books
WITH books AS (
    SELECT household_id, book_no AS old_book_no, year
    FROM sheet_cells LEFT JOIN dated_books USING (household_id, book_no) WHERE book_no >= 1
    UNION SELECT household_id, NULL, year FROM exported_tabs
)
SELECT household_id,
    row_number() OVER (
        PARTITION BY household_id ORDER BY year NULLS FIRST, old_book_no NULLS FIRST
    )::INT AS book_no,
    old_book_no, year
FROM books
