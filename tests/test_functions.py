"""Test column expressions against hand-computed cases and Python's exact arithmetic."""

import csv
import io
from fractions import Fraction
from random import Random

import pytest

from hearthledger.functions import exact, text
from tests.support import create_df, collect_sorted_rows

_LONG_LIMIT = 2**63


def round_or_none(value: Fraction, limit: int = _LONG_LIMIT) -> int | None:
    magnitude = int(abs(value) + Fraction(1, 2))
    return (magnitude if value >= 0 else -magnitude) if magnitude < limit else None


def test_arithmetic_rounds_once_and_returns_null_on_overflow_or_division_by_zero(spark):
    rng = Random(2)

    def generate_int(max_digits: int) -> int:
        return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(0, max_digits))

    operands = [
        (generate_int(18), generate_int(10), generate_int(18)) for _ in range(3000)
    ]
    operands += [
        (5, 1, 2),
        (-5, 1, 2),
        (_LONG_LIMIT - 1, 100, 1),
        (10**15 // 2 - 1, 1, 10**15),
    ]
    result_df = create_df(spark, "a bigint, b bigint, c bigint", operands).selectExpr(
        "*",
        exact.from_cents(exact.multiply_divide("a", "b", "c")) + " * 100",
        exact.ratio("a", "c", 4) + " * 10000",
        exact.multiply_by_cents("a", "b"),
        exact.divide_rounded("a", "b"),
    )
    for a, b, c, scaled, ratio, product, quotient in result_df.collect():
        assert scaled == (round_or_none(Fraction(a * b, c), 10**18) if c else None)
        assert ratio == (round_or_none(Fraction(a * 10_000, c), 10**18) if c else None)
        assert product == round_or_none(Fraction(a * b, 100))
        assert quotient == (round_or_none(Fraction(a, b)) if b else None)


def test_truncates_decimal_digits_toward_zero(spark):
    values_df = create_df(spark, "x double", [(-5.678,), (0.29,), (-0.001,), (None,)])
    assert collect_sorted_rows(values_df, exact.truncate_to("x", 2)) == [
        (None,),
        ("-5.67",),
        ("0.00",),
        ("0.29",),
    ]
