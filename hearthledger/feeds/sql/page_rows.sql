-- The tbody rows of all pages: their cell texts, those texts as prices, and their joined links.
-- Only the two entities that the quote sites use are decoded.
WITH pages AS (
    SELECT * EXCLUDE (body), regexp_extract_all(
        array_to_string(regexp_extract_all(body, '(?is)<tbody\b.*?</tbody>'), ''),
        '(?is)<tr\b.*?</tr>'
    ) AS found
    FROM feed_docs WHERE feed IN ('daily_quotes', 'live_quotes')
), markups AS (
    SELECT * EXCLUDE (found), unnest(found) AS markup,
        generate_subscripts(found, 1)::INT - 1 AS position
    FROM pages
)
SELECT * EXCLUDE (markup),
    [
        replace(replace(regexp_replace(part, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&amp;', '&')
        FOR part IN regexp_extract_all(markup, '(?is)<td\b.*?</td>')
            || [array_to_string(regexp_extract_all(markup, '(?is)<a\b.*?</a>'), '')]
    ] AS texts,
    texts[:-2] AS cells, texts[-1] AS links,
    [
        coalesce(try_cast(regexp_extract(
            replace(regexp_replace(text, '[\s\p{Z}]', '', 'g'), ',', '.'), '^[+-]?\d+(\.\d+)?'
        ) AS DECIMAL(10,2)), 0.00)
        FOR text IN cells
    ] AS prices
FROM markups
