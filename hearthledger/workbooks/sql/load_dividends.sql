-- uses: sheet_rows merged_stocks
SELECT household_id, row_no, cell[1].text AS ticker, cell[2].day AS record_day,
    try_cast(cell[3].number AS DECIMAL(8,2)) AS dividend_brutto,
    (coalesce(try_cast(cell[4].fee AS DECIMAL(4,0)), 0) * 0.01)::DECIMAL(4,2) AS tax_rate,
    try_cast(cell[5].number AS DECIMAL(8,2)) AS exchange_rate,
    try_cast(cell[6].number AS DECIMAL(8,2)) AS dividend_netto_czk,
    cell[1].text IN (SELECT ticker FROM merged_stocks) AND record_day IS NOT NULL
        AND dividend_brutto IS NOT NULL AND dividend_netto_czk IS NOT NULL AS accepted
FROM sheet_rows
WHERE book_no = 0 AND sheet = 'Dividends' AND row_no >= 2 AND ticker IS NOT NULL
