-- uses: extract_securities
-- The stock table after the merge. New stocks may have any unused ids; these are examples.
WITH listed AS (
    SELECT DISTINCT ON (ticker) ticker, report_currency, shares
    FROM extract_securities ORDER BY household_id DESC, row_no DESC
)
SELECT *, stock_id AS stored_id, 'kept' AS action FROM stock ANTI JOIN listed USING (ticker)
UNION ALL BY NAME
SELECT s.* REPLACE (l.report_currency AS report_currency, l.shares AS shares),
    stock_id AS stored_id, 'updated' AS action
FROM stock s JOIN listed l USING (ticker)
UNION ALL BY NAME
SELECT *, 'inserted' AS action,
    (SELECT coalesce(max(stock_id), 0) FROM (FROM stock UNION BY NAME FROM st_price))
        + row_number() OVER (ORDER BY ticker) AS stock_id
FROM listed ANTI JOIN stock USING (ticker)
