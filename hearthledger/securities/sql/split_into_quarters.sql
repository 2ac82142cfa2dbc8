-- uses: report_quarters
SELECT stock_id, report_date, quarter_date, income, profit FROM report_quarters
