-- uses: csv_cells
-- The first three fields of the index and GDP files, and whether the file is its market's last.
WITH files AS (
    SELECT fetch_id, feed, market_id, fetched_at, row_number() OVER (
        PARTITION BY feed, market_id ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1 AS is_latest
    FROM feed_docs WHERE market_id IS NOT NULL AND body IS NOT NULL
)
SELECT files.*, row_no, max(cell_text) FILTER (col_no = 1) AS field_1,
    max(cell_text) FILTER (col_no = 2) AS field_2, max(cell_text) FILTER (col_no = 3) AS field_3
FROM files JOIN csv_cells USING (fetch_id)
GROUP BY ALL
