"""Reference DuckDB queries over the input tables that define each job's expected output."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL
), following AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM numbered
), stretches AS (
    SELECT doc_id, place, array_to_string(words[:width], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM stretches JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), neighbours AS (
    SELECT doc_id, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM texts
), runs AS (
    SELECT doc_id, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS run
    FROM neighbours
), spellings AS (
    SELECT run, hex(encode(run)) AS digits FROM (SELECT DISTINCT run FROM runs WHERE run NOTNULL)
), checksums AS (
    -- CRC-32 bit by bit: a byte is folded in at the first of its eight shifts.
    SELECT run, xor(4294967295, list_reduce(
        flatten([
            [('0x' || digits[i:i + 1])::BIGINT, 0, 0, 0, 0, 0, 0, 0]
            FOR i IN range(1, len(digits), 2)
        ]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295
    )) % 10000 AS bucket
    FROM spellings
), features AS (
    SELECT doc_id, bucket FROM runs JOIN checksums USING (run)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM (
        SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
        FROM features GROUP BY bucket
    )
), weights AS (
    SELECT doc_id, count(*) AS n_features, sum(gain)::BIGINT AS weight
    FROM features JOIN gains USING (bucket) GROUP BY doc_id
), scores AS (
    SELECT doc_id, len(words) >= 20 AS takes_part, coalesce(n_features, 0) AS n_features,
        coalesce(weight, 0) AS weight,
        coalesce(weight, 0) + floor(-1000 * ln(-ln(
            (('0x' || sha256('42:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
        )))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (doc_id) WHERE doc_id IS NOT NULL
), places AS (
    SELECT *, row_number() OVER (ORDER BY takes_part DESC, score DESC, doc_id) AS place,
        5 * count_if(takes_part) OVER () // 100 AS drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= drawn THEN place END AS rank
FROM places
"""
