SELECT household_id, max(book_no) AS book_no FROM sheet_cells WHERE book_no >= 1 GROUP BY ALL
