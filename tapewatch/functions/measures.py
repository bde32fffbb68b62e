"""Exact money and ratio expressions.

Money stays in decimals end to end.  Ratios that decide an alert are compared
by cross-multiplying, never as rounded doubles; doubles are only produced for
reporting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trade_amount(price: Column, quantity: Column) -> Column:
    """Traded amount, exact: decimal(12,4) x decimal(16,4) gives decimal(29,8)."""
    return price * quantity


def _lit_dec(x: Decimal) -> Column:
    x = Decimal(x)
    digits = len(x.as_tuple().digits)
    scale = max(-x.as_tuple().exponent, 0)
    precision = max(digits, scale + 1)
    return F.lit(str(x)).cast(f"decimal({precision},{scale})")


def amplitude_parts(low: Column, high: Column) -> tuple[Column, Column]:
    """Numerator and denominator of the price amplitude ``(high - low) / |low|``.

    A zero low divides by one, so the amplitude then equals the price range;
    the amplitude has no direction and is never negative.
    """
    den = F.when(low == 0, F.lit(1).cast("decimal(12,4)")).otherwise(F.abs(low))
    return high - low, den


def _scaled(num: Column, den: Column, bound) -> tuple[Column, Column]:
    """``num`` and ``bound * den``, both times a power of ten that makes the bound whole.

    A product with a whole number needs no further decimal places, of which a
    wide decimal has none to spare.
    """
    bound = Decimal(bound)
    scale = max(-bound.as_tuple().exponent, 0)
    return num * _lit_dec(Decimal(10**scale)), den * _lit_dec(Decimal(int(bound.scaleb(scale))))


def ratio_at_least(num: Column, den: Column, bound) -> Column:
    """Exact ``num / den >= bound``; false when ``den`` is 0 or null."""
    left, right = _scaled(num, den, bound)
    return F.coalesce(F.when(den > 0, left >= right).when(den < 0, left <= right), F.lit(False))


def ratio_below(num: Column, den: Column, bound) -> Column:
    """Exact ``num / den < bound``; false when ``den`` is 0 or null."""
    left, right = _scaled(num, den, bound)
    return F.coalesce(F.when(den > 0, left < right).when(den < 0, left > right), F.lit(False))


def ratio_order(num: Column, den: Column) -> Column:
    """A sort key for ratios of nonnegative decimals with 4 places: the quotient's first 24 decimals.

    Two different ratios of numbers below 10^8 differ by more than 10^-24.
    """
    whole = lambda x: (x * 10000).cast("decimal(14,0)")
    step = F.lit(10**12).cast("decimal(13,0)")
    n, d = whole(num), whole(den)
    high = F.floor(n / d).cast("decimal(14,0)")
    rest = (n - high * d).cast("decimal(14,0)") * step
    # The quotient may be rounded up at its last place; one step down corrects it.
    digits = lambda r: (lambda q: F.when(q * d > r, q - 1).otherwise(q))(F.floor(r / d).cast("decimal(13,0)"))
    middle = digits(rest)
    low = digits((rest - middle * d).cast("decimal(14,0)") * step)
    return F.struct(high.alias("high"), middle.alias("middle"), low.alias("low"))


def ratio_double(num: Column, den: Column) -> Column:
    """The ratio as a double for reporting; null when ``den`` is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def ratio_tier(num: Column, den: Column, tiers) -> Column:
    """Highest of three thresholds the exact ratio reaches, else the lowest."""
    return (
        F.when(ratio_at_least(num, den, tiers.t3), _lit_dec(tiers.t3))
        .when(ratio_at_least(num, den, tiers.t2), _lit_dec(tiers.t2))
        .otherwise(_lit_dec(tiers.t1))
        .cast("decimal(10,4)")
    )


def with_ratio_text(df: DataFrame, num: str, den: str, scale: int, out: str) -> DataFrame:
    """Add column ``out``: ``num / den`` rounded half away from zero to ``scale`` places.

    Works on the exact ratio with integer arithmetic, so no intermediate
    rounding can move a value across a half.  Intermediate steps are separate
    columns, which keeps the generated code small.  Null when ``den`` is 0.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    tmp = [f"_{out}_{k}" for k in ("n", "d", "q", "r")]
    n, d, q, r = (F.col(c) for c in tmp)
    df = df.withColumn(tmp[0], F.abs(F.col(num)) * factor).withColumn(tmp[1], F.abs(F.col(den)))
    # The decimal quotient may be rounded; one step either way corrects it.
    df = df.withColumn(tmp[2], F.when(d != 0, (n / d).cast("decimal(38,0)")))
    df = df.withColumn(tmp[2], F.when(q * d > n, q - 1).otherwise(q))
    df = df.withColumn(tmp[2], F.when((q + 1) * d <= n, q + 1).otherwise(q))
    df = df.withColumn(tmp[3], F.when(2 * (n - q * d) >= d, q + 1).otherwise(q))
    negative = ((F.col(num) < 0) & (F.col(den) > 0)) | ((F.col(num) > 0) & (F.col(den) < 0))
    text = (r.cast("decimal(38,0)") / factor).cast(f"decimal(38,{scale})").cast("string")
    df = df.withColumn(out, F.when(negative & (r != 0), F.concat(F.lit("-"), text)).otherwise(text))
    return df.drop(*tmp)
