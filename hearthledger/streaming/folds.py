"""Transformations and aggregations used only by the streaming jobs.

Each ``combine_`` function supports incremental aggregation: applying it repeatedly to subsets of
the rows and its own partial results gives the same output as applying it to all rows at once.
"""

from pyspark.sql import DataFrame

from hearthledger.cashflow import codes
from hearthledger.feeds.documents import OLDEST_FIRST
from hearthledger.operators.rows import aggregate, first_per_key
from hearthledger.sources.quarantine import rejection_reason


def build_tick_bars(live_quotes: DataFrame) -> DataFrame:
    """Build a single-tick bar from each ticker's first quote per page, if its price is positive."""
    first_quotes = first_per_key(live_quotes, ["fetch_id", "ticker"], "position")
    return first_quotes.filter("price > 0").selectExpr(
        "ticker",
        "date(fetched_at) AS day",
        "hour(fetched_at) AS hour",
        *(f"price AS {name}" for name in ("open", "high", "low", "close")),
        "1L AS ticks",
        *(f"struct({OLDEST_FIRST}) AS {name}" for name in ("opened", "closed")),
    )


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one OHLC bar per ticker and hour."""
    return aggregate(
        bars,
        ["ticker", "day", "hour"],
        open="min_by(open, opened)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, closed)",
        ticks="sum(ticks)",
        opened="min(opened)",
        closed="max(closed)",
    )


def aggregate_daily_flows(entries: DataFrame) -> DataFrame:
    """Sum and count the entries per household and date."""
    return aggregate(
        entries, ["household_id", "t_date"], amount="sum(amount)", entries="count(*)"
    )


def flows_to_positions(flows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Convert each flow on or after its household's anchor date into a partial cash position."""
    flows_since_anchor = flows.join(anchors, "household_id").filter(
        "t_date >= anchor_date"
    )
    return flows_since_anchor.selectExpr(
        *anchors.columns,
        "anchor_balance + amount AS cash",
        "entries",
        "t_date AS last_date",
    )


def combine_positions(positions: DataFrame) -> DataFrame:
    """Merge partial cash positions into one per household and anchor."""
    return aggregate(
        positions,
        ["household_id", "anchor_date", "anchor_balance"],
        cash="anchor_balance + sum(cash - anchor_balance)",
        entries="sum(entries)",
        last_date="max(last_date)",
    )


def validate_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on entries without a valid date, version, account or category."""
    checks = {
        "no date": "t_date IS NULL",
        "unknown version": f"NOT {codes.IS_KNOWN_VERSION}",
        "unknown account": "category_code IS NULL",
        "unknown category": f"NOT {codes.IS_KNOWN_CATEGORY}",
    }
    categorized = entries.join(
        accounts.select("account_id", "category_code"), "account_id", "left"
    )
    return categorized.withColumn("reason", rejection_reason(checks))


def combine_totals(totals: DataFrame) -> DataFrame:
    """Sum the partial entry counts and amounts per household, month and category."""
    sum_exprs = {name: f"sum({name})" for name in ("entries", "reality", "forecast")}
    return aggregate(
        totals, ["household_id", "month_start", "category_code"], **sum_exprs
    )
