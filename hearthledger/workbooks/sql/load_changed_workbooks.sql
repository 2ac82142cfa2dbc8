-- uses: dated_books loaded_ledger
-- The first load of a store, to which every workbook is new.
SELECT household_id, book_no, year, 'new' AS status, changed_cells,
    coalesce(entries, 0) AS entries, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT household_id, book_no,
        count(DISTINCT (sheet, row_no, col_no)) FILTER (cell_text <> '') AS changed_cells
    FROM sheet_cells WHERE book_no >= 1 GROUP BY ALL
)
LEFT JOIN dated_books USING (household_id, book_no)
LEFT JOIN (
    SELECT household_id, year(t_date)::INT AS year, count(*) AS entries, sum(amount) AS total
    FROM loaded_ledger GROUP BY ALL
) USING (household_id, year)
