-- uses: dated_books
SELECT household_id, year, max(book_no) AS book_no FROM dated_books GROUP BY ALL
