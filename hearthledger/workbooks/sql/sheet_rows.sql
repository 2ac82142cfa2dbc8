-- uses: typed_cells
-- Each row of each tab, as a map from column number to cell.
SELECT household_id, book_no, sheet, row_no,
    map_from_entries(list((col_no, struct_pack(text, amount, number, fee, day)))) AS cell
FROM typed_cells
GROUP BY ALL
