-- Every filled cell once, read in each of the ways that some column needs.
SELECT DISTINCT household_id, book_no, sheet, row_no, col_no, cell_text AS text,
    coalesce(
        try_cast(regexp_extract(replace(text, ',', ''), '^\s*([+-]?\d+)', 1) AS BIGINT), 0
    ) AS amount,
    regexp_extract(replace(text, ',', ''), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS number,
    regexp_extract(replace(text, ',', ''), '^\s*([+-]?\d+(\.\d+)?)', 1) AS fee,
    try_cast(regexp_extract(text, '^(19|20)\d\d-\d\d?-\d\d?$') AS DATE) AS day
FROM sheet_cells
WHERE cell_text <> ''
