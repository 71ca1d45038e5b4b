"""Numeric expressions: exact decimal rounding, NaN guards and strict text parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"

# Decimal text accepted as a number: optional sign, digits with an optional fraction,
# optional exponent. Integer text: optional sign and digits only.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def is_number(c: Column) -> Column:
    """True when ``c`` is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def finite(c: Column) -> Column:
    """``c``, or NULL where it is NaN or infinite."""
    return F.when(F.abs(c) < float("inf"), c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_double(text: Column) -> Column:
    """Decimal text (outer spaces allowed) as DOUBLE; anything else, NaN included, is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Integer text (outer spaces allowed) as BIGINT; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def with_rounded_quotient(df: DataFrame, num: Column, den: Column, out: str) -> DataFrame:
    """Add ``out``: ``num / den`` rounded to a whole number, ties to even, exactly.

    Both inputs hold whole numbers; ``out`` is a BIGINT, NULL when ``den`` is zero or
    NULL. Integral division and remainder on decimals are exact, so the tie test
    ``2 * remainder`` against ``den`` decides the rounding without any intermediate
    rounding. The quotient must fit in a BIGINT.
    """
    n, d = f"_{out}_n", f"_{out}_d"
    t = df.withColumn(n, F.abs(num.cast(_DEC))).withColumn(d, den.cast(_DEC)).withColumn(
        f"_{out}_neg", num < 0
    )
    q = F.expr(f"`{n}` div `{d}`")
    r2 = F.expr(f"(`{n}` % `{d}`) * 2")
    dc = F.col(d)
    bump = F.when((r2 > dc) | ((r2 == dc) & (F.pmod(q, F.lit(2)) == 1)), 1).otherwise(0)
    rounded = (q + bump).cast("bigint")
    t = t.withColumn(out, F.when(dc > 0, F.when(F.col(f"_{out}_neg"), -rounded).otherwise(rounded)))
    return t.drop(n, d, f"_{out}_neg")


def with_scaled_ratio(df: DataFrame, num: Column, den: Column, places: int, out: str) -> DataFrame:
    """Add ``out``: ``num / den`` rounded half-even to ``places`` decimals, as a BIGINT
    count of ``10**-places`` units. NULL when ``den`` is zero or NULL."""
    scaled = num.cast(_DEC) * F.lit(10**places).cast(_DEC)
    return with_rounded_quotient(df, scaled, den, out)


def mean_units(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half-even to ``places`` decimals, as a BIGINT count of
    ``10**-places`` units; NULL when ``count`` is 0.

    ``total`` is a whole number below 1e20 and ``count`` a positive count below 1e9.
    The decimal quotient of ``total * 1e8 / count`` keeps 10 more decimals, so its
    rounding error (under 5e-11) is smaller than the distance from any non-tie to a
    tie (at least 1 / (2 * count)), and exact ties are represented exactly: one
    ``bround`` then gives the exactly rounded mean.
    """
    shift = 8
    num = total.cast("decimal(28,0)") * F.lit(10**shift).cast("decimal(9,0)")
    q = num.cast("decimal(28,0)") / count.cast("decimal(10,0)")
    rounded = F.bround(q, places - shift)
    return F.when(count > 0, (rounded / F.lit(10 ** (shift - places))).cast("bigint"))


def units_to_double(units: Column, places: int) -> Column:
    """A count of ``10**-places`` units as the nearest DOUBLE."""
    return units.cast("double") / float(10**places)
