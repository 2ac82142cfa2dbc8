-- uses: csv_cells
SELECT fetch_id, array_to_string(string_split(file_name, '/')[:-2], '/') AS workbook,
    regexp_replace(string_split(file_name, '/')[-1], '\.csv$', '') AS sheet,
    row_no, col_no, cell_text
FROM csv_cells JOIN feed_docs USING (fetch_id)
WHERE feed = 'tab_csv'
