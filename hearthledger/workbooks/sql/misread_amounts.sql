-- uses: typed_cells
SELECT household_id, book_no, sheet, row_no, col_no, text AS cell_text, amount AS read_as,
    if(fee = '', 'unreadable', 'cut short') AS problem
FROM typed_cells
WHERE book_no >= 1
    AND (fee = '' OR regexp_replace(text, '\D', '', 'g') <> regexp_replace(fee, '\D', '', 'g'))
    AND CASE WHEN sheet IN ('Forecast', 'Report')
        THEN col_no BETWEEN 2 AND 13 AND (row_no BETWEEN 8 AND 19 OR row_no BETWEEN 23 AND 40)
        ELSE col_no IN (2, 6) AND row_no >= 2
            AND regexp_full_match(sheet, 'JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC') END
