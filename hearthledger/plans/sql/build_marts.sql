-- uses: cashflow_by_month cashflow_by_year balance_by_month portfolio_value
-- uses: stock_analysis stock_signals
WITH totals (mart, row_count, total) AS (
    SELECT 'out_cashflow_category_month', count(*), sum(cashflow) * 1.00 FROM cashflow_by_month
    UNION ALL SELECT 'out_cashflow_category_year', count(*), sum(costs) * 1.00 FROM cashflow_by_year
    UNION ALL SELECT 'out_balance_month', count(*), sum(balance_eop) * 1.00 FROM balance_by_month
    UNION ALL SELECT 'out_portfolio', count(*), sum(value) * 1.00 FROM portfolio_value
    UNION ALL SELECT 'dm_stock_analysis', count(*), sum(pe) FROM stock_analysis
    UNION ALL SELECT 'out_stock_analysis_pe_pb', count(*), sum(ratio) FROM stock_signals
)
SELECT mart, row_count, coalesce(total, 0)::DECIMAL(38,2) AS control_total FROM totals
