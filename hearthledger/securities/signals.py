"""Value scores, signal bands derived from each ticker's history, and rankings by score.

A higher score means higher dividends, earnings and book value relative to price. The band position
describes where the score lies and is not investment advice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthledger.functions.exact import to_cents, ratio, truncate_to
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
    first_per_key,
    top_per_key,
)
from hearthledger.settings import BUY_MAX_RETURN, SELL_MIN_RETURN
from hearthledger.sources.scratch import materialize

BAND = ["buy_when_under", "current", "sell_when_over"]


def value_score(mart: DataFrame, keep_order: bool = False) -> DataFrame:
    """Add ``score``, the natural log of ``dy / (pe * pb)``; null unless that ratio is positive.

    A barrier blocks predicate pushdown on the score, but the planner then loses the sort order.
    Set ``keep_order`` to skip the barrier when the next step would otherwise have to sort again.
    """
    # Scaling to integers makes the operands exact, so equal quotients give equal scores.
    quotient = "try_divide(double(dy * 10000), double(pe * 100) * double(pb * 100))"
    scored = mart.selectExpr("*", f"ln({quotient}) AS score")
    return scored if keep_order else with_pushdown_barrier(scored, "score")


def signal_thresholds(
    mart: DataFrame,
    last_day: Column,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Return each ticker's unrounded buy and sell levels and its ``current`` score on ``last_day``.

    The buy level is the lowest score among dates with a subsequent annualized return of at most
    ``buy_max``. The sell level is the highest among those with at least ``sell_min``.
    """
    scored = value_score(mart.filter("ticker IS NOT NULL"))
    return aggregate(
        scored.withColumn("is_current", col("b_date") == last_day),
        ["ticker"],
        buy_when_under=f"min(score) FILTER (WHERE change_percent_pa <= {buy_max})",
        current="max(score) FILTER (WHERE is_current)",
        sell_when_over=f"max(score) FILTER (WHERE change_percent_pa >= {sell_min})",
        quoted="count_if(is_current) > 0",
    )


def stock_signals(
    mart: DataFrame,
    last_day: Column,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Return the band position of each ticker with both levels and a quote on ``last_day``."""
    levels = signal_thresholds(mart, last_day, buy_max, sell_min)
    eligible = levels.filter(
        "quoted AND buy_when_under IS NOT NULL AND sell_when_over IS NOT NULL"
    )
    return band_position(eligible).drop("quoted")


def band_position(levels: DataFrame) -> DataFrame:
    """Truncate the band to two decimals; add ``ratio``: 1 at the buy level, -1 at the sell level."""
    bands = with_expressions(
        with_expressions(levels, **{name: truncate_to(name, 2) for name in BAND}),
        off_centre=to_cents("buy_when_under + sell_when_over - 2 * current"),
        width=to_cents("sell_when_over - buy_when_under"),
    )
    return bands.selectExpr(
        *levels.columns, f"{ratio('off_centre', 'width', 2)} AS ratio"
    )


def stock_screener(daily_snapshot: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's ``top_n`` profitable dividend payers by score from one day's mart."""
    quotes = first_per_key(
        daily_snapshot.filter("market_id IS NOT NULL"), ["stock_id"], "price DESC"
    )
    output_columns = ["stock_id", "ticker", "pe", "pb", "dy", "score"]
    candidates = value_score(quotes.filter("pe > 0 AND pb > 0 AND dy > 0"))
    candidates = materialize(
        candidates.select("market_id", *output_columns), "candidates"
    )
    return (
        top_per_key(candidates, ["market_id"], "score DESC, stock_id", top_n)
        .join(aggregate(candidates, ["market_id"], candidates="count(*)"), "market_id")
        .select("market_id", "place", *output_columns, "candidates")
    )
