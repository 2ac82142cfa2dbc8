-- uses: typed_cells
SELECT household_id, book_no, amount::INT AS year
FROM typed_cells
WHERE book_no >= 1 AND sheet = 'Metrics' AND row_no = 3 AND col_no = 11
    AND amount BETWEEN 1900 AND 2099
