-- uses: import_workbooks
SELECT *, book_no = count(*) OVER (PARTITION BY household_id) AS is_last, (
    SELECT count(DISTINCT (sheet, row_no, col_no)) FROM import_workbooks c
    WHERE c.household_id = o.household_id AND c.book_no = o.book_no AND cell_text <> ''
) AS cells
FROM workbook_order o
