"""Numeric parsing and arithmetic expressions.

Casts run in ANSI mode: text that is not a number makes the job fail instead
of turning silently into NULL. Rounding uses ``F.round``, which rounds half
away from zero on decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.text import blank_to_null

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(24,4)"

# A JSON number rendered with an exponent, such as 1.234567825E7.
_EXPONENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"


def to_decimal(col: Column, dtype: str = PRICE_TYPE) -> Column:
    """Blank to NULL, then a strict cast; extra decimals round half away from zero."""
    return blank_to_null(col).cast(dtype)


def to_bigint(col: Column) -> Column:
    """Blank to NULL, then a strict integer cast ('12.0' fails)."""
    return blank_to_null(col).cast("bigint")


def plain_number_text(col: Column) -> Column:
    """Rewrite exponent notation as plain decimal text, leaving other text untouched.

    JSON numbers parsed into a string field come back as Java renders a double,
    e.g. ``1.234567825E7``; raw quote columns hold plain text such as ``12345678.25``.
    """
    widened = col.try_cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(widened, r"0+$", ""), r"\.$", "")
    return F.when(col.rlike(_EXPONENT_NUMBER) & widened.isNotNull(), trimmed).otherwise(col)


def whole_number_text(col: Column) -> Column:
    """As ``plain_number_text``, and without a fraction of zeros: ``1e3`` and ``1000.0`` become ``1000``."""
    return F.regexp_replace(plain_number_text(col), r"^([+-]?[0-9]+)\.0*$", "$1")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either side is NULL or the divisor is 0."""
    return F.when(denominator != 0, numerator / denominator)


def percent_change(current: Column, earlier: Column) -> Column:
    """(current / earlier - 1) * 100 as a double; NULL for a NULL or zero base."""
    cur = current.cast("double")
    base = earlier.cast("double")
    return F.when(base != 0, (cur / base - F.lit(1.0)) * F.lit(100.0))


def exact_mean(col: Column, scale: int) -> Column:
    """Mean of non-NULL values rounded half away from zero to ``scale`` places.

    The input is widened to scale 10 first so that the division keeps 14
    places and the final rounding happens on an exact decimal, not a double.
    """
    return F.round(F.avg(col.cast("decimal(28,10)")), scale).cast(f"decimal(38,{scale})")
