"""Definitions and schemas of all tables that the jobs read or write."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

from pyspark.sql.types import StructType

from hearthledger.functions.dates import DateFormat
from hearthledger.operators.asof import TIME_BUCKET, time_bucket
from hearthledger.settings import BASE_CURRENCY

SUBPARTITIONS = 100


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: Directory name in the store and table name in SQL.
        columns: Schema as a DDL string. ``NOT NULL`` is enforced on every write.
        export: Parquet file or directory in the input directory, without the extension. Supplies
            rows until the store has a full snapshot. If unset, the table starts empty.
        export_filter: SQL predicate that selects this table's rows from a shared export.
        day: Business date column.
        partition: Low-cardinality integer SQL expression, such as a year. Each partition is
            stored separately and can be overwritten without rewriting the others.
        subpartition: SQL expression from 0 to 99 that defines a second partition level.
        bucketed_by: Columns by which the history can be bucketed, mapped to their SQL expressions.
        key: Unique key columns; streams keep one row per key.
        order: Sort columns for appended files. Rows with the same first column go to one file.
        file_format: Spark data source format.
        options: Data source options.
    """

    name: str
    columns: str
    export: str | None = None
    export_filter: str | None = None
    day: str | None = None
    partition: str | None = None
    subpartition: str | None = None
    bucketed_by: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        """The parsed schema; requires an active SparkSession."""
        return StructType.fromDDL(self.columns)

    @property
    def partition_id(self) -> str | None:
        """The SQL expression for the partition ID used in reads and overwrites, e.g. 201603."""
        if self.subpartition:
            return f"({self.partition}) * {SUBPARTITIONS} + ({self.subpartition})"
        return self.partition


# Landed input (read-only).

_CELL_COLUMNS = """
    household_id bigint NOT NULL, book_no int NOT NULL, sheet string NOT NULL,
    row_no int NOT NULL, col_no int NOT NULL, cell_text string"""

CELLS = Table("sheet_cells", _CELL_COLUMNS, export="sheet_cells")
DOCUMENTS = Table(
    "feed_docs",
    """fetch_id bigint NOT NULL, feed string NOT NULL, market_id bigint, file_name string NOT NULL,
    b_date date NOT NULL, fetched_at timestamp_ntz NOT NULL, body string""",
    export="feed_docs",
)

# Company reference data (read-only and optional).

PUBLICATIONS = Table(
    "st_publication",
    """stock_id bigint NOT NULL, report_date date NOT NULL, periods_per_year int NOT NULL,
    published_on date""",
    export="st_publication",
)
SHARE_COUNTS = Table(
    "st_shares",
    "stock_id bigint NOT NULL, valid_from date NOT NULL, shares bigint, split_factor decimal(10,4)",
    export="st_shares",
)

# Lookup tables.

VERSIONS = Table("tr_version", "version_code int NOT NULL, name string NOT NULL")
TYPES = Table("tr_type", "type_code int NOT NULL, name string NOT NULL")
CATEGORIES = Table(
    "tr_category",
    "category_code int NOT NULL, name string NOT NULL, type_code int NOT NULL",
)

# Base tables.

LEDGER = Table(
    "tr_transaction",
    """household_id bigint NOT NULL, entry_id string NOT NULL, amount bigint NOT NULL,
    account_id bigint NOT NULL, note string, t_date date, version_code int NOT NULL""",
    export="tr_transaction",
    day="t_date",
    partition="coalesce(year(t_date), 0)",
    subpartition="int(pmod(household_id, 17))",
)
ACCOUNTS = Table(
    "tr_account",
    """account_id bigint NOT NULL, household_id bigint NOT NULL, account_name string NOT NULL,
    category_code int NOT NULL""",
    export="tr_account",
)
BALANCES = Table(
    "tr_balance",
    "household_id bigint NOT NULL, b_date date, balance bigint NOT NULL",
    export="tr_balance",
    day="b_date",
)
STOCKS = Table(
    "stock",
    """stock_id bigint NOT NULL, ticker string NOT NULL, shares bigint, report_currency string,
    company string, market_id bigint,
    splits array<struct<last_pre_split_date: date, factor: decimal(10,4)>>""",
    export="stock",
)
PRICES = Table(
    "st_price",
    "stock_id bigint NOT NULL, price decimal(10,2) NOT NULL, b_date date",
    export="st_price",
    day="b_date",
    partition="coalesce(year(b_date), 0)",
    bucketed_by={"stock_id": "stock_id", TIME_BUCKET: time_bucket("b_date")},
)
TRADES = Table(
    "st_trades",
    """household_id bigint NOT NULL, stock_id bigint NOT NULL, quantity int NOT NULL,
    buy_date date NOT NULL, buy_price decimal(8,2) NOT NULL, buy_charge decimal(8,2) NOT NULL,
    sell_date date, sell_price decimal(8,2), sell_charge decimal(8,2)""",
    export="st_trades",
    day="buy_date",
)
DIVIDENDS = Table(
    "st_dividends",
    """stock_id bigint NOT NULL, record_day date NOT NULL, dividend_brutto decimal(8,2) NOT NULL,
    exchange_rate decimal(8,2), tax_rate decimal(4,2) NOT NULL,
    dividend_netto_czk decimal(8,2) NOT NULL""",
    export="st_dividends",
    day="record_day",
)
REPORTS = Table(
    "st_report",
    """stock_id bigint NOT NULL, report_date date NOT NULL, period_year int NOT NULL,
    periods_per_year int NOT NULL, period_number int NOT NULL, assets bigint NOT NULL,
    equity bigint NOT NULL, income bigint NOT NULL, profit bigint NOT NULL""",
    export="st_report",
    day="report_date",
)
RATES = Table(
    "exchange_rate",
    "b_date date NOT NULL, currency string NOT NULL, price decimal(10,2) NOT NULL",
    export="exchange_rate",
    day="b_date",
)
QUOTE_ARCHIVE = Table(
    "quote_archive",
    "day date NOT NULL, ticker string NOT NULL, price decimal(10,2)",
    day="day",
)

# Index and GDP share one long-format export but are stored as separate tables.

_SERIES_COLUMNS = (
    "market_id bigint NOT NULL, obs_day date NOT NULL, obs_value decimal(12,2)"
)

MACRO_SERIES = Table(
    "macro_series", f"{_SERIES_COLUMNS}, series string NOT NULL", export="macro_series"
)
INDEX, GDP = (
    Table(
        series,
        MACRO_SERIES.columns,
        export="macro_series",
        export_filter=f"series = '{series}'",
        day="obs_day",
    )
    for series in ("px", "gdp")
)

BASE_TABLES = (
    LEDGER,
    ACCOUNTS,
    BALANCES,
    STOCKS,
    PRICES,
    TRADES,
    DIVIDENDS,
    REPORTS,
    RATES,
    INDEX,
    GDP,
)

# Single-row table of the store's currency settings, written once they differ from the defaults.

CURRENCY_SETTINGS = Table(
    "currency_settings",
    """base_currency string NOT NULL, currencies array<string> NOT NULL,
    quote_currency string NOT NULL""",
)

# Declared order of each exported ``workbook`` or landed ``old_book_no``, and the exported cells.

WORKBOOK_ORDER = Table(
    "workbook_order",
    "household_id bigint NOT NULL, place int NOT NULL, workbook string, old_book_no int",
)
EXPORTED_CELLS = Table(
    "exported_cells",
    """workbook string NOT NULL, sheet string NOT NULL, row_no int NOT NULL, col_no int NOT NULL,
    cell_text string""",
)

# Last loaded state of each tab with its workbook's load metrics, and the cells for each digest.

LOADED_TABS = Table(
    "loaded_tabs",
    """household_id bigint NOT NULL, book_no int NOT NULL, sheet string NOT NULL,
    digest bigint NOT NULL, year int, as_of_month date NOT NULL, alone boolean NOT NULL,
    accepted bigint NOT NULL, rejected bigint NOT NULL""",
)
LOADED_CELLS = Table("loaded_cells", f"{_CELL_COLUMNS}, digest bigint NOT NULL")

# The few entries a load needs even when it skips their year partition, as of a ledger version.

NOTABLE_ENTRIES = Table(
    "notable_entries",
    "household_id bigint, entry_id string, account_id bigint, t_date date, ledger_write string",
)

# Output workbook tabs delivered to the households.

FORECAST_TABS = Table("forecast_tabs", _CELL_COLUMNS)
ANALYSIS_TABS = Table("analysis_tabs", _CELL_COLUMNS)

# Report tables.

_CASHFLOW_MEASURES = """
    cashflow bigint, revenues bigint, costs bigint, job bigint, passive bigint, rest bigint,
    needs bigint, wants bigint, savings bigint"""

CASHFLOW_BY_MONTH = Table(
    "out_cashflow_category_month",
    f"household_id bigint, year int, month int, {_CASHFLOW_MEASURES}",
)
CASHFLOW_BY_YEAR = Table(
    "out_cashflow_category_year", f"household_id bigint, year int, {_CASHFLOW_MEASURES}"
)
BALANCE_BY_MONTH = Table(
    "out_balance_month",
    """household_id bigint, t_date date, year int, month int, balance_bop bigint, cashflow bigint,
    balance_eop bigint""",
)
PORTFOLIO = Table("out_portfolio", "household_id bigint, asset string, value bigint")
STOCK_ANALYSIS = Table(
    "dm_stock_analysis",
    """b_date date, stock_id bigint, price decimal(18,2), ticker string, shares bigint,
    report_currency string, exchange_rate decimal(10,2), last_report_publish_date date,
    assets bigint, equity bigint, last_reported_quarter date, profit_last_4q bigint,
    revenue_last_4q bigint, profit_last_4q_czk bigint, revenue_last_4q_czk bigint,
    assets_czk bigint, equity_czk bigint, debt_czk bigint, debt_percent decimal(18,2),
    roe decimal(18,4), npm decimal(18,4), pe decimal(18,2), pb decimal(18,2), ps decimal(18,2),
    dividends_total_netto_czk bigint, change_percent decimal(18,2),
    change_percent_pa decimal(18,2), dy decimal(18,4)""",
)
STOCK_SIGNALS = Table(
    "out_stock_analysis_pe_pb",
    """ticker string, buy_when_under decimal(18,2), current decimal(18,2),
    sell_when_over decimal(18,2), ratio decimal(18,2)""",
)
MARKET_RATIOS = Table(
    "out_index_gdp_ratio",
    "market_id bigint, day date, px_value decimal(12,2), gdp_value decimal(12,2), px_gdp bigint",
)
RATIO_FREQUENCY = Table(
    "out_index_gdp_frequency",
    "market_id bigint, px_gdp bigint, days bigint, frequency decimal(8,4)",
)
SERIES_REPORT = Table(
    "series_report",
    "market_id bigint NOT NULL, day date NOT NULL, px_value decimal(12,2), gdp_value decimal(18,4)",
    day="day",
    order=("market_id", "day"),
    file_format="csv",
    options={
        "header": "true",
        "dateFormat": DateFormat.SLASHED.write_pattern,
        "mode": "FAILFAST",
    },
)

# Tables maintained by the streaming jobs.

_FETCH_COLUMNS = "fetched_at timestamp_ntz, fetch_id bigint"
_HOUSEHOLD_BUCKET = "int(pmod(household_id, 31))"

STREAMED_QUOTES = Table(
    "streamed_quotes",
    f"stock_id bigint, b_date date, price decimal(10,2), {_FETCH_COLUMNS}, position int",
    partition="year(b_date) * 100 + month(b_date)",
    key=("stock_id", "b_date"),
)
STREAMED_RATES = Table(
    "streamed_rates",
    f"b_date date, currency string, price decimal(10,2), {_FETCH_COLUMNS}",
    key=("b_date", "currency"),
)
PENDING_QUOTES = Table(
    "pending_quotes", STREAMED_QUOTES.columns, key=STREAMED_QUOTES.key
)
PENDING_RATES = Table("pending_rates", STREAMED_RATES.columns, key=STREAMED_RATES.key)
STREAMED_INDEX = Table(
    "streamed_index",
    f"market_id bigint, obs_day date, obs_value decimal(10,2), {_FETCH_COLUMNS}, line_no int",
    partition="year(obs_day)",
    subpartition="month(obs_day)",
    key=("market_id", "obs_day"),
)
HOURLY_BARS = Table(
    "hourly_bars",
    f"""ticker string, day date, hour int, open decimal(10,2), high decimal(10,2),
    low decimal(10,2), close decimal(10,2), ticks bigint, opened struct<{_FETCH_COLUMNS}>,
    closed struct<{_FETCH_COLUMNS}>""",
    partition="year(day) * 10000 + month(day) * 100 + day(day)",
    key=("ticker", "day", "hour"),
)
STREAMED_FLOWS = Table(
    "streamed_flows",
    "household_id bigint, t_date date, amount bigint, entries bigint",
    partition=_HOUSEHOLD_BUCKET,
)
STREAMED_ANCHORS = Table(
    "streamed_anchors", "household_id bigint, anchor_date date, anchor_balance bigint"
)
CASH_POSITIONS = Table(
    "cash_positions",
    """household_id bigint, anchor_date date, anchor_balance bigint, cash bigint, entries bigint,
    last_date date""",
    partition=_HOUSEHOLD_BUCKET,
    key=("household_id", "anchor_date", "anchor_balance"),
)
CASHFLOW_TOTALS = Table(
    "cashflow_totals",
    """household_id bigint, month_start date, category_code int, entries bigint, reality bigint,
    forecast bigint""",
    partition="year(month_start)",
    subpartition="month(month_start)",
    key=("household_id", "month_start", "category_code"),
)
CURRENT_QUOTES = Table(
    "current_quotes",
    "stock_id bigint, b_date date, price decimal(10,2)",
    key=("stock_id",),
)


@cache
def rates_in(base_currency: str, table: Table = RATES) -> Table:
    """Return the rate table for ``base_currency``. Each base has its own, so they never mix.

    Non-default bases add a six-decimal ``fine_price``, as two decimals are too few for small rates.
    """
    if base_currency == BASE_CURRENCY:
        return table
    columns = f"{table.columns}, fine_price decimal(18,6)"
    if table is RATES:
        columns = """b_date date NOT NULL, currency string NOT NULL, price decimal(18,2) NOT NULL,
            fine_price decimal(18,6) NOT NULL, origin string NOT NULL"""
    return replace(
        table, name=f"{table.name}_{base_currency}", columns=columns, export=None
    )


@cache
def restated_analysis() -> Table:
    """Return the ``STOCK_ANALYSIS`` variant for stores that convert quotes to the base currency."""
    columns = """
        stock_id bigint, b_date date, ticker string, shares bigint, report_currency string,
        base_currency string NOT NULL, quote_rate decimal(18,6), report_rate decimal(18,6),
        price decimal(22,6), last_report_publish_date date, assets bigint, equity bigint,
        last_reported_quarter date, profit_last_4q bigint, revenue_last_4q bigint,
        assets_base bigint, equity_base bigint, profit_last_4q_base bigint,
        revenue_last_4q_base bigint, debt_base bigint, debt_percent decimal(18,2),
        roe decimal(18,4), npm decimal(18,4), pe decimal(18,2), pb decimal(18,2), ps decimal(18,2),
        dy decimal(18,4), change_percent decimal(18,2), change_percent_pa decimal(18,2)"""
    return replace(STOCK_ANALYSIS, columns=columns)


def get_tables_by_name() -> dict[str, Table]:
    """Return all tables defined in this module, keyed by name."""
    return {
        value.name: value for value in globals().values() if isinstance(value, Table)
    }
