-- uses: sheet_rows merged_stocks
SELECT household_id, row_no, cell[1].text AS ticker, cell[2].day AS buy_date,
    try_cast(cell[3].number AS DECIMAL(8,2)) AS buy_price,
    try_cast(cell[4].number AS INT) AS quantity,
    coalesce(try_cast(cell[5].fee AS DECIMAL(8,2)), 0.00) AS buy_charge,
    cell[15].day AS sell_date,
    if(cell[15] IS NULL, NULL, try_cast(cell[16].number AS DECIMAL(8,2))) AS sell_price,
    if(cell[15] IS NULL, NULL, coalesce(try_cast(cell[17].fee AS DECIMAL(8,2)), 0.00))
        AS sell_charge,
    cell[1].text IN (SELECT ticker FROM merged_stocks)
        AND buy_date IS NOT NULL AND buy_price IS NOT NULL AND quantity IS NOT NULL
        AND (cell[15] IS NULL OR sell_date IS NOT NULL AND sell_price IS NOT NULL) AS accepted
FROM sheet_rows
WHERE book_no = 0 AND sheet = 'Trades' AND row_no >= 3 AND ticker IS NOT NULL
QUALIFY row_no = 2 + row_number() OVER (PARTITION BY household_id ORDER BY row_no)
