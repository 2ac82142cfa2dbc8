"""Raw landing-zone documents: one row per download, with its ``feed``, fetch time and ``body``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hearthledger.operators.rows import first_per_key
from hearthledger.sources.scratch import materialize

DAILY_QUOTES = "daily_quotes"
LIVE_QUOTES = "live_quotes"
FX_RATES = "fx_rates"
INDEX_CSV = "index_csv"
GDP_CSV = "gdp_csv"
TAB_CSV = "tab_csv"

# Downloads are ordered by these columns, so results do not depend on arrival order.
FETCH_COLUMNS = ["fetched_at", "fetch_id"]
OLDEST_FIRST = "fetched_at, fetch_id"
NEWEST_FIRST = "fetched_at DESC, fetch_id DESC"

_MOST_LISTED_IDS = 2000


def filter_by_feed(documents: DataFrame, feed: str) -> DataFrame:
    """Return the documents for the given feed."""
    return documents.filter(f"feed = '{feed}'")


def filter_before(documents: DataFrame, as_of: date) -> DataFrame:
    """Return documents dated before ``as_of``, since the current day's data may still change."""
    return documents.filter(f"b_date < DATE'{as_of}'")


def latest_per_market(documents: DataFrame, feed: str) -> DataFrame:
    """Return the latest ``feed`` document for each market."""
    return latest_per_key(
        filter_by_feed(documents, feed).filter("market_id IS NOT NULL"), ["market_id"]
    )


def latest_per_key(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest document per key, ranking a narrow projection that excludes ``body``.

    A small set of ids is pushed down as an IN filter so the scan can skip the other bodies. A
    larger set is materialized and semi-joined.
    """
    latest = first_per_key(
        documents.select(*keys, *FETCH_COLUMNS), keys, NEWEST_FIRST
    ).select("fetch_id")
    id_literals = [f"{fetch_id}L" for (fetch_id,) in latest.take(_MOST_LISTED_IDS + 1)]
    if len(id_literals) > _MOST_LISTED_IDS:
        return documents.join(
            materialize(latest, "latest-documents"), "fetch_id", "left_semi"
        )
    return documents.filter(f"fetch_id IN ({', '.join(id_literals) or 'NULL'})")
