"""Tab names and cell positions in the workbook templates. Rows and columns are 1-based.

In each column mapping, the first column determines whether a row is populated.
"""

# Workbooks are keyed by household and number: 0 for stocks, 1 and up for cash-flow years.
BOOK = ["household_id", "book_no"]
TAB = [*BOOK, "sheet"]
STOCK_BOOK = 0

# Cash-flow workbook: accounts, year and opening balance.
METRICS_TAB = "Metrics"
ACCOUNT_ROWS = (*range(3, 15), *range(18, 36))
ACCOUNT_COLUMNS = {"account_name": 1, "category": 2}
YEAR_ROW, YEAR_COLUMN = 3, 11
BALANCE_LABEL = "Balance BOY"
BALANCE_FIRST_ROW = 2
BALANCE_COLUMNS = {"label": 10, "balance": 11}

# Cash-flow workbook: one tab per month, with a revenue block (side R) and a cost block (side C)
# located COST_BLOCK_OFFSET columns to the right.
MONTH_TABS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
ENTRY_FIRST_ROW = 2
ENTRY_COLUMNS = {"account": 1, "amount": 2, "note": 3}
COST_BLOCK_OFFSET = 4

# Cash-flow workbook: the plan and actuals tabs share a layout of one account and 12 month columns.
PLAN_TAB, ACTUAL_TAB = "Forecast", "Report"
REVENUE_ROWS = tuple(range(8, 20))
COST_ROWS = tuple(range(23, 41))
BUDGET_ROWS = REVENUE_ROWS + COST_ROWS
BUDGET_ACCOUNT_COLUMN = 1
BUDGET_MONTH_COLUMNS = range(2, 14)

# Stock workbook: the watchlist.
WATCHLIST_TAB = "Analysis"
WATCHLIST_FIRST_ROW = 2
WATCHLIST_COLUMNS = {"ticker": 1, "report_currency": 14, "shares": 15}
LIVE_PRICE_COLUMN = 12

# Stock workbook: purchased lots.
TRADES_TAB = "Trades"
TRADES_FIRST_ROW = 3
TRADE_COLUMNS = {
    "ticker": 1,
    "buy_date": 2,
    "buy_price": 3,
    "quantity": 4,
    "buy_charge": 5,
    "sell_date": 15,
    "sell_price": 16,
    "sell_charge": 17,
}

# Stock workbook: dividends per share.
DIVIDENDS_TAB = "Dividends"
DIVIDENDS_FIRST_ROW = 2
DIVIDEND_COLUMNS = {
    "ticker": 1,
    "record_day": 2,
    "dividend_brutto": 3,
    "tax_rate": 4,
    "exchange_rate": 5,
    "dividend_netto_czk": 6,
}

# Stock workbook: company results, on a tab named after the ticker.
REPORTS_FIRST_ROW = 2
REPORT_COLUMNS = {"period": 1, "income": 2, "profit": 3, "assets": 4, "equity": 5}
