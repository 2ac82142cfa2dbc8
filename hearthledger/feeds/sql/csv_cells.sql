-- The non-empty fields of all CSV documents, numbered by counting the separators before them.
WITH tokens AS (
    SELECT fetch_id, unnest(found) AS token, generate_subscripts(found, 1) AS position
    FROM (
        SELECT fetch_id, regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]'
        ) AS found
        FROM feed_docs WHERE feed IN ('tab_csv', 'index_csv', 'gdp_csv')
    )
), fields AS (
    SELECT fetch_id, position, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        1 + count(*) FILTER (token[-1] = chr(10)) OVER (
            PARTITION BY fetch_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )::INT AS row_no
    FROM tokens
)
SELECT fetch_id, row_no,
    row_number() OVER (PARTITION BY fetch_id, row_no ORDER BY position)::INT AS col_no,
    if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS cell_text
FROM fields
QUALIFY cell_text <> ''
