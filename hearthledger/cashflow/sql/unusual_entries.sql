WITH entries AS (
    SELECT * FROM tr_transaction WHERE version_code = 1
), medians AS (
    SELECT household_id, account_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM entries GROUP BY ALL HAVING count(*) >= 12
), spreads AS (
    SELECT household_id, account_id, median_amount,
        list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS spread
    FROM entries JOIN medians USING (household_id, account_id) GROUP BY ALL
)
SELECT household_id, entry_id, account_id, amount, median_amount, spread
FROM entries JOIN spreads USING (household_id, account_id)
WHERE abs(amount - median_amount) > greatest(10 * spread, abs(median_amount))
