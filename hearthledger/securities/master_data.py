"""Enrich the stock table with data not in the workbooks: splits, company names and home markets."""

from datetime import date

from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.keys import require_unique
from hearthledger.operators.rows import aggregate, with_expressions
from hearthledger.securities.prices import (
    BY_DAY,
    USABLE_SPLITS,
    adjust_splits,
    attach_security,
)

STATED_SPLITS_SCHEMA = "stock_id bigint, last_pre_split_date date, factor decimal(10,4)"
STATED_LISTINGS_SCHEMA = "ticker string, company string, market_id bigint"

_SPLIT_KEY = ["stock_id", "last_pre_split_date"]


def announced_splits(share_counts: DataFrame, stated_splits: DataFrame) -> DataFrame:
    """Union registered and stated splits, keeping the largest factor per stock and date."""
    is_invalid = (
        "stock_id IS NULL OR last_pre_split_date IS NULL OR (factor > 0) IS NOT TRUE"
    )
    if row := stated_splits.filter(is_invalid).first():
        raise ValueError(
            f"a split needs a stock, a day and a positive factor: {row.asDict()}"
        )
    registered_splits = share_counts.filter("split_factor > 0").selectExpr(
        "stock_id", "valid_from - 1 AS last_pre_split_date", "split_factor AS factor"
    )
    return aggregate(
        registered_splits.unionByName(stated_splits), _SPLIT_KEY, factor="max(factor)"
    )


def classify_splits(splits: DataFrame, stocks: DataFrame, as_of: date) -> DataFrame:
    """Label each split with an ``action``: rejected, known, pending or recorded."""
    existing = stocks.selectExpr(
        "stock_id", f"{USABLE_SPLITS}.last_pre_split_date AS known_days"
    )
    action = f"""CASE
        WHEN known_days IS NULL THEN 'rejected'
        WHEN array_contains(known_days, last_pre_split_date) THEN 'known'
        WHEN last_pre_split_date >= DATE'{as_of}' THEN 'pending'
        ELSE 'recorded'
    END"""
    return with_expressions(
        splits.join(existing, "stock_id", "left"), action=action
    ).drop("known_days")


def add_splits(stocks: DataFrame, splits: DataFrame) -> DataFrame:
    """Append ``splits`` to each stock's existing splits array."""
    splits_expr = "sort_array(collect_list(struct(last_pre_split_date, factor)))"
    joined = stocks.join(
        aggregate(splits, ["stock_id"], added=splits_expr), "stock_id", "left"
    )
    return with_expressions(
        joined, splits="coalesce(splits || added, splits, added)"
    ).drop("added")


def split_effects(
    splits: DataFrame, prices: DataFrame, old_stocks: DataFrame, new_stocks: DataFrame
) -> DataFrame:
    """Add the count of pre-split ``quotes`` and the last one's old and new adjusted price."""
    affected_prices = lookup_join(
        prices, splits.select("stock_id").distinct(), ["stock_id"], "left_semi"
    )
    keys = ["stock_id", "b_date"]
    daily = aggregate(
        affected_prices.dropna(subset="b_date"), keys, n="count(*)", price="max(price)"
    )
    last_quotes = (
        daily.join(with_expressions(splits, b_date="last_pre_split_date"), keys, "full")
        .selectExpr(
            *splits.columns,
            f"coalesce(sum(n) OVER ({BY_DAY}), 0) AS quotes",
            f"max(IF(n > 0, struct(b_date, price), NULL)) OVER ({BY_DAY}) AS quote",
        )
        .filter("last_pre_split_date IS NOT NULL")
    )

    def with_adjusted_price(
        df: DataFrame, stocks: DataFrame, output_column: str
    ) -> DataFrame:
        quotes = attach_security(
            df.select("*", "quote.*"), stocks.select("stock_id", "splits")
        )
        return adjust_splits(quotes).selectExpr(
            *df.columns, f"price AS {output_column}"
        )

    with_old_price = with_adjusted_price(last_quotes, old_stocks, "old_price")
    return with_adjusted_price(with_old_price, new_stocks, "new_price").drop("quote")


def fill_missing_listings(
    stocks: DataFrame, listings: DataFrame, stated_listings: DataFrame
) -> DataFrame:
    """Fill missing companies and markets by ticker, preferring ``stated_listings`` to ``listings``.

    ``changed`` flags the stocks that were updated.
    """
    require_unique(stated_listings, ["ticker"])
    for name, source in {"stated": stated_listings, "listed": listings}.items():
        lookup = source.selectExpr("ticker", f"struct(company, market_id) AS {name}")
        stocks = lookup_join(stocks, lookup, ["ticker"], "left")
    company = "coalesce(nullif(company, ''), nullif(stated.company, ''), listed.company, company)"
    market = "coalesce(market_id, stated.market_id, listed.market_id)"
    changed = f"NOT ({company} <=> company AND {market} <=> market_id)"
    filled = with_expressions(
        stocks, company=company, market_id=market, changed=changed
    )
    return filled.drop("stated", "listed")
