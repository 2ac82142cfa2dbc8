-- uses: workbook_order read_cells
SELECT c.household_id, coalesce(o.book_no, c.book_no) AS book_no, sheet, row_no, col_no, cell_text
FROM sheet_cells c
LEFT JOIN workbook_order o ON o.household_id = c.household_id AND old_book_no = c.book_no
UNION ALL
SELECT household_id, book_no, sheet, row_no, col_no, cell_text
FROM exported_tabs JOIN workbook_order USING (household_id, year) JOIN read_cells USING (fetch_id)
WHERE old_book_no IS NULL
