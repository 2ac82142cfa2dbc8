-- uses: named_entries
WITH counts AS (
    SELECT category_code, trim(regexp_replace(lower(note), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain,
        count(*) AS estimate
    FROM named_entries WHERE version_code = 1 AND plain <> '' GROUP BY ALL
)
SELECT category_code,
    row_number() OVER (PARTITION BY category_code ORDER BY estimate DESC, plain)::INT AS place,
    sum(estimate) OVER (PARTITION BY category_code)::BIGINT AS n, plain AS note, estimate
FROM counts
QUALIFY place <= 20
