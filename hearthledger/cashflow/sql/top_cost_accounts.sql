-- uses: named_entries
WITH spending AS (
    SELECT household_id, year, account_id, account, -sum(amount)::BIGINT AS spent
    FROM named_entries WHERE version_code = 1 AND t_date IS NOT NULL AND type = 'Cost' GROUP BY ALL
)
SELECT s.household_id, s.year,
    row_number() OVER (same_year ORDER BY s.spent DESC, s.account_id)::INT AS place,
    s.account_id, s.account, s.spent,
    round(s.spent::HUGEINT * 100000 // sum(s.spent) OVER same_year * 0.00001, 4)::DECIMAL(5,4)
        AS share,
    b.spent AS spent_before
FROM spending s
LEFT JOIN spending b
    ON b.household_id = s.household_id AND b.account_id = s.account_id AND b.year = s.year - 1
WHERE s.spent > 0
WINDOW same_year AS (PARTITION BY s.household_id, s.year)
QUALIFY place <= 5
