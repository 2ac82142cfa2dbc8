"""Entry points for the streaming jobs.

Each job processes the files available in its input table's folder and stops. Rerunning it with the
same ``store_dir`` resumes from the checkpoint. ``files_per_batch`` limits the micro-batch size.
Rows keep their fetch timestamp and id, so a later batch can determine which record takes precedence.

Stocks and accounts are read as a snapshot at the start of each run. Those registered later apply
only to files that arrive afterwards.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow.balances import latest_balance
from hearthledger.cashflow.ledger import MONTH, partial_account_totals, filter_actuals
from hearthledger.feeds import documents, quotes, rates, series
from hearthledger.feeds.documents import FETCH_COLUMNS, NEWEST_FIRST, OLDEST_FIRST
from hearthledger.operators.rows import first_per_key
from hearthledger.portfolio.holdings import POSITION, open_positions, value_positions
from hearthledger.securities.prices import latest_price
from hearthledger.settings import DEFAULT_AS_OF, HISTORY_START, SHARE_CODE_PREFIX
from hearthledger.sources import tables
from hearthledger.sources.currencies import resolve_currencies
from hearthledger.sources.exports import stream_table
from hearthledger.sources.quarantine import filter_valid_rows, quarantine_batch
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store, collect_partitions
from hearthledger.streaming import folds
from hearthledger.streaming.catch_up import DeferralPolicy, run_incremental_merge


def stream_daily_quotes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    share_prefix: str = SHARE_CODE_PREFIX,
) -> DataFrame:
    """Stream the price lists, keeping the first published quote per stock and day.

    Files are read only once, so quotes dated on or after ``as_of`` are deferred to
    ``pending_quotes`` until a run whose ``as_of`` is past their date.
    """
    store = Store(spark, input_dir, store_dir)
    share_codes = quotes.share_codes(store.read(tables.STOCKS), share_prefix)
    pages = _read_feed_stream(store, documents.DAILY_QUOTES, files_per_batch)
    daily_quotes = run_incremental_merge(
        store,
        pages.filter(f"b_date > DATE'{HISTORY_START}'"),
        tables.STREAMED_QUOTES,
        extract=lambda batch, _: quotes.extract_daily_quotes(batch, share_codes),
        combine=quotes.first_quotes,
        embargo=DeferralPolicy(tables.PENDING_QUOTES, f"b_date < DATE'{as_of}'"),
    )
    return daily_quotes.select(*quotes.QUOTE_KEY, "price")


def stream_fx_rates(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream FX rate documents, keeping the first valid one per day and quarantining invalid ones.

    As with quotes, rates dated on or after ``as_of`` are deferred to ``pending_rates``. Rates are in
    the store's base currency. Changing it restarts the stream from scratch into separate tables.
    """
    store = Store(spark, input_dir, store_dir)
    currencies = resolve_currencies(store)
    target_table = tables.rates_in(currencies.base, tables.STREAMED_RATES)
    pending_table = tables.rates_in(currencies.base, tables.PENDING_RATES)

    def extract(batch: DataFrame, label: str) -> DataFrame:
        validated = rates.validate_rate_documents(
            batch, currencies.base, currencies.listed
        )
        quarantine_batch(store, target_table.name, validated, label)
        return rates.extract_fx_rates(validated)

    fx_rates = run_incremental_merge(
        store,
        _read_feed_stream(store, documents.FX_RATES, files_per_batch).filter(
            f"b_date >= DATE'{HISTORY_START}'"
        ),
        target_table,
        extract,
        combine=lambda df: first_per_key(df, ["b_date", "currency"], OLDEST_FIRST),
        embargo=DeferralPolicy(pending_table, f"b_date < DATE'{as_of}'"),
    )
    return fx_rates.drop(*FETCH_COLUMNS)


def stream_index_values(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the index files, keeping the latest published value per market and day."""
    store = Store(spark, input_dir, store_dir)
    key_cols = ["market_id", "obs_day"]
    index_values = run_incremental_merge(
        store,
        _read_feed_stream(store, documents.INDEX_CSV, files_per_batch),
        tables.STREAMED_INDEX,
        extract=lambda batch, _: filter_valid_rows(series.read_index_csv(batch)).dropna(
            subset="obs_value"
        ),
        combine=lambda df: first_per_key(df, key_cols, f"{NEWEST_FIRST}, line_no DESC"),
    )
    return index_values.select(*key_cols, "obs_value", "fetch_id")


def stream_live_bars(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the live quote pages, aggregating each ticker's prices into hourly OHLC bars."""
    store = Store(spark, input_dir, store_dir)
    stocks = store.read(tables.STOCKS)
    bars = run_incremental_merge(
        store,
        _read_feed_stream(store, documents.LIVE_QUOTES, files_per_batch),
        tables.HOURLY_BARS,
        extract=lambda batch, _: folds.build_tick_bars(
            quotes.extract_live_quotes(batch, stocks)
        ),
        combine=folds.combine_bars,
    )
    return bars.drop("opened", "closed")


def stream_cash_position(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ledger, maintaining each household's cash position.

    Each batch adds its totals to the positions, touching only the buckets of its households. Totals
    are also stored per household and date, so a new anchor balance can be applied without rereading
    the ledger.
    """
    store = Store(spark, input_dir, store_dir)
    latest_anchors = latest_balance(store.read(tables.BALANCES))
    is_resumed = store.has_written(tables.STREAMED_ANCHORS)
    if not is_resumed:
        store.replace(tables.STREAMED_ANCHORS, latest_anchors)
    anchors = store.read(tables.STREAMED_ANCHORS)

    def extract(batch: DataFrame, label: str) -> DataFrame:
        flows = folds.aggregate_daily_flows(batch)
        if not store.has_written(tables.STREAMED_FLOWS, label):
            flows = store.append(tables.STREAMED_FLOWS, flows, label)
        return folds.flows_to_positions(flows, anchors)

    entries = filter_actuals(
        stream_table(spark, input_dir, tables.LEDGER, files_per_batch)
    )
    dated_entries = entries.filter("t_date IS NOT NULL").select(
        "household_id", "t_date", "amount"
    )
    run_incremental_merge(
        store, dated_entries, tables.CASH_POSITIONS, extract, folds.combine_positions
    )
    if is_resumed:
        _recompute_reanchored_positions(store, materialize(latest_anchors, "anchors"))
    return store.read(tables.CASH_POSITIONS).drop("anchor_balance")


def stream_cashflow_totals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ledger, maintaining totals per household, month and category across all months.

    Entries without a valid date, version, account or category are quarantined.
    """
    store = Store(spark, input_dir, store_dir)
    accounts = store.read(tables.ACCOUNTS)

    def extract(batch: DataFrame, label: str) -> DataFrame:
        quarantine_batch(
            store, "streamed_entries", folds.validate_entries(batch, accounts), label
        )
        return partial_account_totals(batch, accounts, MONTH)

    entries = stream_table(spark, input_dir, tables.LEDGER, files_per_batch).drop(
        "note"
    )
    return run_incremental_merge(
        store, entries, tables.CASHFLOW_TOTALS, extract, folds.combine_totals
    )


def stream_holdings_value(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the quotes, keeping the latest per stock, and value open positions at those prices."""
    store = Store(spark, input_dir, store_dir)
    latest_quotes = run_incremental_merge(
        store,
        stream_table(spark, input_dir, tables.PRICES, files_per_batch).filter(
            "price > 0"
        ),
        tables.CURRENT_QUOTES,
        extract=lambda batch, _: batch,
        combine=latest_price,
    )
    valuations = value_positions(
        open_positions(store.read(tables.TRADES)), latest_quotes
    )
    return valuations.select(*POSITION, "quantity", "b_date", "price", "value")


def _recompute_reanchored_positions(store: Store, anchors: DataFrame) -> None:
    """Recompute the cash positions of households whose anchor has changed."""
    previous_anchors = store.read(tables.STREAMED_ANCHORS)
    stale = previous_anchors.union(
        store.read(tables.CASH_POSITIONS).select(*previous_anchors.columns)
    ).subtract(anchors)
    changed_ids = (
        anchors.subtract(previous_anchors)
        .union(stale)
        .select("household_id")
        .distinct()
    )
    changed_ids = materialize(changed_ids, "moved-anchors")
    if buckets := collect_partitions(changed_ids, tables.CASH_POSITIONS):
        unchanged = store.read(tables.CASH_POSITIONS, buckets).join(
            changed_ids, "household_id", "left_anti"
        )
        flows = store.read(tables.STREAMED_FLOWS, buckets).join(
            changed_ids, "household_id", "left_semi"
        )
        recomputed = folds.combine_positions(folds.flows_to_positions(flows, anchors))
        store.replace_partitions(
            tables.CASH_POSITIONS, unchanged.unionByName(recomputed), buckets
        )
        store.replace(tables.STREAMED_ANCHORS, anchors)


def _read_feed_stream(
    store: Store, feed: str, files_per_batch: int | None
) -> DataFrame:
    document_stream = stream_table(
        store.spark, store.input_dir, tables.DOCUMENTS, files_per_batch
    )
    return documents.filter_by_feed(document_stream, feed)
