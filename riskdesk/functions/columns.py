"""Scalar column functions.

Every function takes and returns ``pyspark.sql.Column`` objects and uses only
built-in expressions, so a plan that uses them is fully code-generated and
needs no Python worker. They are safe under ANSI mode: malformed input gives
null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit-score bands of the rating scale: (lowest score, highest score, rating),
# bounds inclusive, rating 1 being the best. Any other score rates 0.
RATING_BANDS = (
    (800, 850, 1),
    (750, 799, 2),
    (700, 749, 3),
    (650, 699, 4),
    (600, 649, 5),
    (300, 599, 6),
)

_QUOTE_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INF = float("inf")


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def parse_quote_date(text: Column) -> Column:
    """Read a month/day/two-digit-year quote date such as ``6/30/21`` as a DATE.

    The year ``yy`` means ``20yy``. Anything that is not three numeric parts of
    one or two, one or two and exactly two digits, or that names no real
    calendar day (``6/31/21``, ``13/31/21``), gives null.
    """
    month = F.regexp_extract(text, _QUOTE_DATE, 1).try_cast("int")
    day = F.regexp_extract(text, _QUOTE_DATE, 2).try_cast("int")
    year = F.regexp_extract(text, _QUOTE_DATE, 3).try_cast("int") + 2000
    first_of_month = F.make_date(year, F.least(F.greatest(month, F.lit(1)), F.lit(12)), F.lit(1))
    valid = (text.rlike(_QUOTE_DATE) & month.between(1, 12)
             & day.between(F.lit(1), F.dayofmonth(F.last_day(first_of_month))))
    return F.when(valid, F.date_add(first_of_month, day - 1))


def parse_quote_price(text: Column) -> Column:
    """Read a plain (``10.123``) or scientific (``1.01E+01``) decimal as a DOUBLE.

    Returns null unless the text is such a number and its value is finite and
    above zero, so ``N/A``, ``-``, ``1,05E+01``, ``nan``, zero and negative
    prices are all null.
    """
    value = text.try_cast("double")
    ok = text.rlike(_DECIMAL) & (value > 0) & (value < F.lit(_INF))
    return F.when(ok, value)


def is_month_end(date: Column) -> Column:
    return date == F.last_day(date)


def month_ends_between(start: Column, end: Column) -> Column:
    """Number of month-end dates d with ``start <= d <= end``; 0 when reversed or
    when either date is null.

    Counting month-ends up to ``end`` and subtracting those before ``start``
    gives ``12*years + months + (end is a month-end)``; for 2021-06-30 to
    2022-02-28 that is 9, where ``months_between`` would give 8.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return F.greatest(F.lit(0), months + F.when(is_month_end(end), 1).otherwise(0))


def months_since(first: Column, date: Column) -> Column:
    """Whole calendar months from ``first`` to ``date``."""
    return (F.year(date) - F.year(first)) * 12 + (F.month(date) - F.month(first))


def round_half_even(col: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places with halves going to the even digit.

    Scales, rounds to the nearest integer with ``rint`` (half to even on the
    binary value) and scales back, so 0.125 gives 0.12 and 0.575 gives 0.57.
    """
    scale = float(10 ** decimals)
    return F.rint(col * scale) / scale


def fico_rating(score: Column, bands=RATING_BANDS, fallback: int = 0) -> Column:
    """Rating of a credit score by ``bands`` of (lowest, highest, rating), bounds
    inclusive; ``fallback`` otherwise (by default 1 best to 6, else 0).

    Only whole scores inside a band are rated: null, NaN, fractional and
    out-of-range scores get ``fallback``.
    """
    s = score.cast("double")
    whole = s.isNotNull() & ~F.isnan(s) & (s == F.floor(s))
    rating = None
    for lo, hi, grade in bands:
        cond = whole & s.between(lo, hi)
        rating = F.when(cond, grade) if rating is None else rating.when(cond, grade)
    return rating.otherwise(fallback).cast("int")


def classify(pd: Column, threshold: float) -> Column:
    """1 when ``pd`` is strictly above ``threshold``, else 0 (null and NaN give 0)."""
    return F.when(~F.isnan(pd) & (pd > F.lit(threshold)), 1).otherwise(0).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when either is null or the denominator is 0."""
    ratio = F.try_divide(numerator, F.when(denominator != 0, denominator))
    return F.when(F.abs(ratio) < F.lit(_INF), ratio)


def holdout_is_test(key: Column, seed: int = 123, test_fraction: float = 0.3) -> Column:
    """Seeded hold-out membership that depends only on the key.

    ``u`` is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned 32-bit integer; the row is a test row when ``u < fraction * 2**32``.
    The answer does not depend on partitioning, row order or other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return u.cast("double") < F.lit(float(test_fraction) * 4294967296.0)
