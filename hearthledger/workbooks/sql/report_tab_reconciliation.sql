-- uses: sheet_rows current_books extract_transactions
WITH books AS (
    FROM current_books
    SEMI JOIN (FROM sheet_cells WHERE sheet = 'Report') USING (household_id, book_no)
), summary AS (
    SELECT household_id, year, month, if(row_no < 20, 'R', 'C') AS side, cell[1].text AS account,
        sum(cell[month + 1].amount) AS total
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM sheet_rows WHERE sheet = 'Report')
    JOIN books USING (household_id, book_no)
    WHERE (row_no BETWEEN 8 AND 19 OR row_no BETWEEN 23 AND 40) AND account IS NOT NULL
    GROUP BY ALL
), typed AS (
    SELECT t.household_id, year, month(t_date)::INT AS month, side, account,
        sum(if(side = 'C', -amount, amount)) AS total
    FROM extract_transactions t
    JOIN books b ON b.household_id = t.household_id AND b.year = year(t_date)
    GROUP BY ALL
)
SELECT household_id, year, month, side, account, coalesce(summary.total, 0)::BIGINT AS reported,
    coalesce(typed.total, 0)::BIGINT AS entered, reported - entered AS difference
FROM summary FULL JOIN typed USING (household_id, year, month, side, account)
WHERE difference <> 0
