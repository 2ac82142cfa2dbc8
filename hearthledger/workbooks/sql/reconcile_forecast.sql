-- uses: extract_budget last_books
WITH reconciled AS (
    SELECT *, CASE WHEN (year, month) < (2016, 6) THEN actual
                   WHEN (year, month) = (2016, 6) THEN greatest(plan, actual)
                   ELSE plan END AS new_plan
    FROM extract_budget JOIN last_books USING (household_id, book_no)
)
SELECT household_id, year, month, row_no, r.plan AS plan_before, actual, new_plan AS plan,
    new_plan <> r.plan AS changed
FROM reconciled r
