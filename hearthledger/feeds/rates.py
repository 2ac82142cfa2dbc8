"""Parse exchange rates from JSON documents quoted in foreign units per unit of base currency."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, json_array_length, lit, when

from hearthledger.feeds.documents import (
    FETCH_COLUMNS,
    FX_RATES,
    OLDEST_FIRST,
    filter_by_feed,
)
from hearthledger.functions.exact import to_micros, ratio
from hearthledger.operators.rows import with_pushdown_barrier, first_per_key
from hearthledger.settings import BASE_CURRENCY, FOREIGN_CURRENCIES
from hearthledger.sources.quarantine import filter_valid_rows, rejection_reason

RATE_COLUMNS = ["b_date", "currency", "price"]

# Exclusive lower bound for a valid rate.
_MIN_RATE = 1e-6

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_rate_documents(
    documents: DataFrame,
    base: str = BASE_CURRENCY,
    currencies: Sequence[str] = FOREIGN_CURRENCIES,
) -> DataFrame:
    """Return each rate document with its parsed ``rates`` and a rejection ``reason`` if invalid."""
    currencies = _non_base_currencies(base, currencies)
    fields = ", ".join(f"{currency}: double" for currency in currencies)
    schema = f"content struct<base: string, rates: struct<{fields}>>, complete boolean"
    # The parser ignores trailing content after the first value, so wrap the body in two ways: only
    # a single JSON value is valid both as an array's sole element and before another object field.
    is_single_element = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    wrapped_body = concat(lit('{"content":'), "body", lit(',"complete":true}'))
    envelope = when(is_single_element, wrapped_body)
    parsed = filter_by_feed(documents, FX_RATES).select(
        *FETCH_COLUMNS,
        "b_date",
        "file_name",
        from_json(envelope, schema, _STRICT_JSON).alias("json"),
    )
    checks = {
        "not a JSON object": "json.complete IS NULL OR json.content IS NULL",
        "missing or other base currency": f"json.content.base IS DISTINCT FROM '{base}'",
    } | {
        f"no usable rate for {currency}": (
            f"(json.content.rates.{currency} > {_MIN_RATE}) IS NOT TRUE"
        )
        for currency in currencies
    }
    validated = with_pushdown_barrier(parsed, "json").withColumn(
        "reason", rejection_reason(checks)
    )
    return validated.selectExpr("* EXCEPT (json)", "json.content.*")


def extract_fx_rates(validated: DataFrame) -> DataFrame:
    """Return each currency's ``price`` in the base currency from the first valid document per day.

    The base currency is included at 1 so that conversions need no special case. ``fine_price`` is
    the same value with six decimal places instead of two.
    """
    currencies = validated.schema["rates"].dataType.names
    map_entries = ", ".join(
        f"'{currency}', rates.{currency}" for currency in currencies
    )
    daily_rates = first_per_key(
        filter_valid_rows(validated), ["b_date"], OLDEST_FIRST
    ).selectExpr(
        "b_date",
        *FETCH_COLUMNS,
        f"explode(map({map_entries}, base, 1D)) AS (currency, rate)",
    )
    # Invert in decimal arithmetic to keep ties exact: 1 / 0.32 is 3.125 and rounds up. Rates of ten
    # million or more invert to 0 at six decimal places, so the cap only prevents overflow.
    inverse = "(10000000 div CAST(least(rate, 1E7) AS DECIMAL(32,24))) * 0.0000001"
    return daily_rates.selectExpr(
        "b_date",
        "currency",
        f"CAST({inverse} AS DECIMAL(10,2)) AS price",
        f"CAST({inverse} AS DECIMAL(18,6)) AS fine_price",
        "'loaded' AS origin",
        *FETCH_COLUMNS,
    )


def restate_rates(rates: DataFrame, base: str, currencies: Sequence[str]) -> DataFrame:
    """Restate ``base`` and ``currencies`` rates in ``base``, on days when its price is positive."""
    price_micros = to_micros("fine_price" if "fine_price" in rates.columns else "price")
    rates = rates.selectExpr("b_date", "currency", f"{price_micros} AS worth")
    base_rates = rates.filter(col("currency") == base).filter("worth > 0")
    selected = rates.filter(
        col("currency").isin(base, *_non_base_currencies(base, currencies))
    )
    return selected.join(
        base_rates.selectExpr("b_date", "worth AS unit"), "b_date"
    ).selectExpr(
        "b_date",
        "currency",
        f"{ratio('worth', 'unit', 2)} AS price",
        f"{ratio('worth', 'unit', 6)} AS fine_price",
        "'restated' AS origin",
    )


def _non_base_currencies(base: str, currencies: Sequence[str]) -> list[str]:
    """Validate the currency codes and return the distinct ``currencies`` other than ``base``."""
    non_base = sorted(set(currencies) - {base})
    if not non_base or not all(
        re.fullmatch("[A-Z]{3}", code) for code in (base, *non_base)
    ):
        raise ValueError(
            "name a base and at least one other currency, each by three capitals"
        )
    return non_base
