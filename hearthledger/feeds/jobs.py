"""Entry points for incremental loads of quotes, FX rates and economic series.

Incremental loads keep no separate state: the watermark is the latest date in the target table, and
appends are atomic, so reruns are idempotent. Invalid documents are quarantined first, because
their dates are never reprocessed once the append advances the watermark.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthledger.concurrency import run_concurrently
from hearthledger.feeds import documents, quotes, rates, series
from hearthledger.feeds.quotes import QUOTE_KEY
from hearthledger.functions.dates import DateFormat, format_date
from hearthledger.operators import increments
from hearthledger.operators.increments import newer_than
from hearthledger.operators.keys import upsert
from hearthledger.operators.rows import aggregate, first_per_key, union_all
from hearthledger.settings import DEFAULT_AS_OF, HISTORY_START, SHARE_CODE_PREFIX
from hearthledger.sources.currencies import (
    EURO_BASE,
    Currencies,
    save_currencies,
    resolve_currencies,
)
from hearthledger.sources.files import landed_documents
from hearthledger.sources.quarantine import filter_valid_rows, append_quarantined_rows
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store, collect_partitions
from hearthledger.sources.tables import (
    DOCUMENTS,
    GDP,
    INDEX,
    PRICES,
    QUOTE_ARCHIVE,
    RATES,
    STOCKS,
    Table,
)

# Rates are loaded from HISTORY_START inclusive; all other feeds start the day after.
_BEFORE_FIRST_RATE = HISTORY_START - timedelta(days=1)


def missing_days(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """List pending quote and rate dates for the downloader, with their landed document counts."""
    store = Store(spark, input_dir, store_dir)

    def get_pending_days(
        feed: str, table: Table, default: date, fmt: DateFormat
    ) -> DataFrame:
        days = increments.missing_days(
            store.read_newest(table), table.day, default, as_of
        )
        return days.withColumns(
            {"feed": lit(feed), "request_day": format_date("day", fmt)}
        )

    rate_table = resolve_currencies(store).rates
    days = union_all(
        [
            get_pending_days(
                documents.DAILY_QUOTES, PRICES, HISTORY_START, DateFormat.DOTTED
            ),
            get_pending_days(
                documents.FX_RATES, rate_table, _BEFORE_FIRST_RATE, DateFormat.ISO
            ),
        ]
    )
    non_empty_docs = store.read(DOCUMENTS).filter(
        f"feed IN {documents.DAILY_QUOTES, documents.FX_RATES} AND body <> ''"
    )
    doc_counts = aggregate(non_empty_docs, ["feed", "b_date AS day"], landed="count(*)")
    return days.join(doc_counts, ["feed", "day"], "left").selectExpr(
        "feed", "day", "request_day", "mark", "coalesce(landed, 0) AS documents"
    )


def extract_daily_quotes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the quotes from all price lists, with lineage columns to trace each price."""
    store = Store(spark, input_dir, store_dir)
    daily_quotes = _extract_stock_quotes(store, store.read(DOCUMENTS))
    return daily_quotes.select("fetch_id", "position", "market_id", *QUOTE_KEY, "price")


def extract_live_quotes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the intraday price history from all live quote pages."""
    store = Store(spark, input_dir, store_dir)
    live_quotes = quotes.extract_live_quotes(store.read(DOCUMENTS), store.read(STOCKS))
    return live_quotes.select(
        "fetch_id", "position", "market_id", "b_date", "ticker", "price"
    )


def extract_fx_rates(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return daily exchange rates with the ``fetch_id`` of their source document."""
    store = Store(spark, input_dir, store_dir)
    config = resolve_currencies(store)
    validated = rates.validate_rate_documents(
        store.read(DOCUMENTS), config.base, config.listed
    )
    return rates.extract_fx_rates(validated).select(*rates.RATE_COLUMNS, "fetch_id")


def read_index_csv(
    spark: SparkSession, input_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return the dated rows from all index files, giving the revision history of each level."""
    lines = series.read_index_csv(
        landed_documents(spark, input_dir, documents.INDEX_CSV, csv_dir)
    )
    return filter_valid_rows(lines).drop("fetched_at", "line")


def extract_gdp(
    spark: SparkSession, input_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return the quarterly rows from all GDP files, giving each estimate's revision history."""
    records = series.extract_gdp(
        landed_documents(spark, input_dir, documents.GDP_CSV, csv_dir)
    )
    return filter_valid_rows(records).drop("fetched_at", "line")


def load_daily_quotes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    share_prefix: str = SHARE_CODE_PREFIX,
) -> DataFrame:
    """Append quotes newer than the latest stored date and return the appended rows."""
    store = Store(spark, input_dir, store_dir)
    pages = _read_pending_documents(store, [PRICES], HISTORY_START, as_of)
    parsed = materialize(quotes.parse_price_lists(pages), "price-lists")

    def get_first_quotes() -> DataFrame:
        listed = quotes.listed_quotes(
            parsed, quotes.share_codes(store.read(STOCKS), share_prefix)
        )
        return quotes.first_quotes(listed).select(*QUOTE_KEY, "price")

    new_quotes, _ = run_concurrently(
        spark,
        get_first_quotes,
        lambda: append_quarantined_rows(store, "price_lists", parsed),
    )
    return store.append(PRICES, new_quotes).select(*new_quotes.columns)


def load_quote_archive(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    codes: Sequence[str] = (),
    first_day: date = HISTORY_START + timedelta(days=1),
) -> DataFrame:
    """Append new prices to the archive, keyed by day and exchange code, and return the full table.

    The archive needs no stock IDs, so it can track any ``codes``, such as bonds. The default is all
    known shares. An empty archive is loaded from ``first_day``.
    """
    store = Store(spark, input_dir, store_dir)
    if codes:
        tracked_codes = spark.createDataFrame(
            [(code,) for code in set(codes)], "code string"
        )
    else:
        tracked_codes = quotes.share_codes(store.read(STOCKS))
    pages = _read_pending_documents(
        store, [QUOTE_ARCHIVE], first_day - timedelta(days=1), as_of
    )
    new_quotes = quotes.first_quotes(
        quotes.extract_daily_quotes(pages, tracked_codes), "code"
    )
    store.append(
        QUOTE_ARCHIVE, new_quotes.selectExpr("b_date AS day", "code AS ticker", "price")
    )
    return store.read(QUOTE_ARCHIVE)


def merge_quote_revisions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    share_prefix: str = SHARE_CODE_PREFIX,
) -> DataFrame:
    """Upsert quotes from corrected and late-arriving price lists, which the incremental load skips.

    Only the affected year partitions are rewritten. Returns each applied quote with its outcome.
    """
    store = Store(spark, input_dir, store_dir)
    daily_quotes = _extract_stock_quotes(
        store, documents.filter_before(store.read(DOCUMENTS), as_of), share_prefix
    )
    revised = materialize(quotes.revised_quotes(daily_quotes), "revised-quotes")
    years = collect_partitions(revised, PRICES)
    existing = store.read(PRICES, years)
    store.replace_partitions(PRICES, upsert(existing, revised, QUOTE_KEY), years)
    return quotes.describe_revisions(revised, existing)


def load_fx_rates(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str | None = None,
    currencies: Sequence[str] = (),
) -> DataFrame:
    """Append rates newer than the latest stored date and return the appended rows.

    Uses the store's currency config. ``currencies`` can be overridden, but the base must match.
    """
    store = Store(spark, input_dir, store_dir)
    config = resolve_currencies(store, base_currency, currencies)
    new_rates = _extract_new_rates(store, [config.rates], as_of, config)
    return store.append(config.rates, new_rates).select(*rates.RATE_COLUMNS)


def change_base_currency(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str = EURO_BASE.base,
    currencies: Sequence[str] = EURO_BASE.listed,
    quote_currency: str | None = None,
) -> DataFrame:
    """Change the base currency for the store and all later jobs, and return the new rate table.

    Stored rates are restated, and later dates are loaded from documents in the new base. Quotes and
    dividends are not converted; ``quote_currency`` only corrects their declared currency. The
    config is saved last, so an interrupted run leaves the store consistent in its old base.
    """
    store = Store(spark, input_dir, store_dir)
    old_config = resolve_currencies(store)
    new_config = Currencies(
        base_currency, tuple(currencies), quote_currency or old_config.quotes
    )

    # Use the original rate history for all dates it covers, to avoid double rounding.
    history = {RATES: store.read(RATES)}
    if old_config.rates is not RATES:
        history[old_config.rates] = newer_than(
            store.read(old_config.rates), history[RATES], "b_date"
        )
    rate_dfs = [
        (
            df
            if table is new_config.rates
            else rates.restate_rates(df, new_config.base, new_config.listed)
        )
        for table, df in history.items()
    ]
    rate_dfs.append(
        _extract_new_rates(store, {RATES, old_config.rates}, as_of, new_config)
    )
    written = store.replace(new_config.rates, union_all(rate_dfs))
    save_currencies(store, new_config)
    return written


def load_index(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Append new dates from each market's latest index file and return the appended rows.

    Reads ``<csv_dir>/<market_id>/*.csv`` if ``csv_dir`` is set, otherwise the landed documents.
    """
    store = Store(spark, input_dir, store_dir)
    lines = series.read_index_csv(
        _read_latest_files(store, documents.INDEX_CSV, csv_dir)
    )
    return _append_series(store, INDEX, lines)


def load_gdp(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Append new quarters from each market's latest GDP file and return the appended rows.

    Reads ``<csv_dir>/<market_id>/*.csv`` if ``csv_dir`` is set, otherwise the landed documents.
    """
    store = Store(spark, input_dir, store_dir)
    records = series.extract_gdp(_read_latest_files(store, documents.GDP_CSV, csv_dir))
    return _append_series(store, GDP, records)


def _read_pending_documents(
    store: Store, tables: Collection[Table], default: date, as_of: date
) -> DataFrame:
    """Read documents dated after the latest date in ``tables`` and before ``as_of``.

    The watermark is collected first so that the scan can skip files for earlier dates.
    """
    day_dfs = [
        store.read_newest(table).selectExpr(f"{table.day} AS day") for table in tables
    ]
    (watermark,) = union_all(day_dfs).selectExpr("string(max(day))").first()
    past_docs = documents.filter_before(store.read(DOCUMENTS), as_of)
    return past_docs.filter(f"b_date > DATE'{watermark or default}'")


def _extract_new_rates(
    store: Store, tables: Collection[Table], as_of: date, config: Currencies
) -> DataFrame:
    """Extract rates newer than the latest date in ``tables`` and quarantine invalid documents."""
    pending = _read_pending_documents(store, tables, _BEFORE_FIRST_RATE, as_of)
    validated = rates.validate_rate_documents(pending, config.base, config.listed)
    validated = materialize(validated, "rate-documents")
    append_quarantined_rows(
        store, f"fx_rates{config.rates.name.removeprefix(RATES.name)}", validated
    )
    return rates.extract_fx_rates(validated)


def _extract_stock_quotes(
    store: Store, pages: DataFrame, prefix: str = SHARE_CODE_PREFIX
) -> DataFrame:
    return quotes.extract_daily_quotes(
        pages, quotes.share_codes(store.read(STOCKS), prefix)
    )


def _read_latest_files(store: Store, feed: str, csv_dir: str | None) -> DataFrame:
    landed = landed_documents(store.spark, store.input_dir, feed, csv_dir)
    return documents.latest_per_market(landed.filter("body IS NOT NULL"), feed)


def _append_series(store: Store, table: Table, lines: DataFrame) -> DataFrame:
    """Append new rows, keeping the last line per market and day, and quarantine invalid lines."""
    lines = materialize(lines, "lines")
    deduped = first_per_key(
        filter_valid_rows(lines), ["market_id", "obs_day"], "line_no DESC"
    )
    new_rows = newer_than(
        deduped, store.read(table), "obs_day", HISTORY_START, by=["market_id"]
    )
    appended, _ = run_concurrently(
        store.spark,
        lambda: store.append(table, new_rows.withColumn("series", lit(table.name))),
        lambda: append_quarantined_rows(store, table.name, lines),
    )
    value_as_source_type = col("obs_value").cast(lines.schema["obs_value"].dataType)
    return appended.select("market_id", "obs_day", value_as_source_type)
