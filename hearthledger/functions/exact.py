"""Fixed-point monetary arithmetic that rounds exactly once, half away from zero.

Reported figures feed thresholds and logarithms, so an error in the last digit matters. Spark's
decimal division first rounds to an intermediate scale, which can change that digit, and it is
about four times slower than the integer division used here.

Functions take and return SQL expression strings so they can be composed. Null operands, division
by zero and overflow return null instead of raising an error.
"""


def to_cents(amount: str) -> str:
    """Convert an amount with two decimal places to integer cents."""
    return f"try_cast(({amount}) * 100 AS BIGINT)"


def to_micros(amount: str) -> str:
    """Convert an amount with up to six decimal places to integer micros (millionths)."""
    return f"try_cast(({amount}) * 1000000 AS BIGINT)"


def from_cents(cents: str) -> str:
    """Convert integer cents to ``decimal(18,2)``; the inverse of ``to_cents``."""
    return _as_decimal(cents, 2)


def divide_rounded(numerator: str, denominator: str) -> str:
    """Divide an integer by a small integer ``denominator``, rounding to the nearest integer."""
    divisor = _null_if_zero(denominator)
    return (
        f"(({numerator}) div {divisor} + 2 * (({numerator}) % {divisor}) div {divisor})"
    )


def multiply_by_cents(value: str, cents: str) -> str:
    """Multiply an integer by a price or rate given in cents, rounding to the nearest integer."""
    remainder_product = divide_rounded(f"({value}) % 100 * {cents}", "100")
    return f"try_add(try_multiply(({value}) div 100, {cents}), {remainder_product})"


def multiply_divide(value: str, multiplier: str | int, denominator: str) -> str:
    """Compute ``value * multiplier / denominator`` on integers, rounding to the nearest integer.

    Supports results of up to 18 digits. The quotient is computed in half units, and an odd count
    rounds away from zero. Falls back to wide decimals only for rare products that overflow 64 bits.
    """
    divisor = _null_if_zero(denominator)
    doubled = f"2L * ({multiplier})"
    wide_product = f"({value}) * CAST({doubled} AS DECIMAL(19,0))"
    half_units = (
        f"coalesce(try_multiply({value}, {doubled}) div {divisor}, "
        f"try_cast(try_divide({wide_product} - {wide_product} % {divisor}, {divisor}) AS BIGINT))"
    )
    return f"({half_units} - {half_units} div 2)"


def divide_by_product(value: str, factors: str, radix: int) -> str:
    """Divide an integer by the product of any number of factors, rounding to the nearest integer.

    ``factors`` is an array of positive fixed-point integers in units of ``1 / radix``. Uses long
    division in base ``radix``: the value is doubled, padded with one zero digit per factor, and
    divided by each factor in turn, giving the exact quotient in half units.
    """
    partial = f"(done.rest * {radix} + digit)"
    divide_step = f"""(digits, factor) -> aggregate(
        digits,
        named_struct('digits', CAST(array() AS ARRAY<BIGINT>), 'rest', 0L),
        (done, digit) -> named_struct(
            'digits', array_append(done.digits, {partial} div factor), 'rest', {partial} % factor
        )
    ).digits"""
    doubled = f"try_multiply(2L, {value})"
    dividend = (
        f"CAST(array({doubled}) || array_repeat(0L, size({factors})) AS ARRAY<BIGINT>)"
    )
    return f"""aggregate(
        aggregate({factors}, {dividend}, {divide_step}),
        0L,
        (halves, digit) -> try_add(try_multiply(halves, {radix}), digit),
        halves -> halves - halves div 2
    )"""


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two integers and return the quotient as ``decimal(18, scale)``."""
    return _as_decimal(multiply_divide(numerator, 10**scale, denominator), scale)


def multiply_by_rate(value: str, rate: str) -> str:
    """Multiply an integer by a ``decimal(18,6)`` rate, rounding to the nearest integer."""
    return f"try_cast(round(CAST({value} AS DECIMAL(19,0)) * {rate}) AS BIGINT)"


def scale_amount(amount: str, multiplier: str, denominator: str) -> str:
    """Scale an amount with six decimal places by an integer ratio, returning ``decimal(18,2)``."""
    product = f"try_multiply({amount}, CAST({multiplier} AS DECIMAL(19,0)))"
    in_range = f"abs(try_divide(double({product}), {denominator})) < 2E16"
    half_cents = f"({product} div (CAST({denominator} AS DECIMAL(19,0)) * 0.005))"
    return f"try_cast(IF({in_range}, {half_cents}, NULL) * 0.005 AS DECIMAL(18,2))"


def truncate_to(value: str, scale: int) -> str:
    """Truncate toward zero to ``decimal(18, scale)``: at scale 2, -5.678 becomes -5.67."""
    truncated = f"IF({value} >= 0, floor({value}, {scale}), ceil({value}, {scale}))"
    return f"try_cast({truncated} AS DECIMAL(18,{scale}))"


def _null_if_zero(divisor: str) -> str:
    return f"IF(({divisor}) = 0, NULL, {divisor})"


def _as_decimal(unscaled: str, scale: int) -> str:
    return f"try_cast(({unscaled}) * 1E-{scale}BD AS DECIMAL(18,{scale}))"
