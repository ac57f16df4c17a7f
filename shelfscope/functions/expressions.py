"""Scalar column expressions.

Everything here compiles to JVM-side expressions, so it stays inside
whole-stage code generation and filters on it can reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.config import AGE_BANDS, DAYPARTS


def ts_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with wall-clock columns do not
    go through the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def in_window(ts: str | Column, start: str, end: str) -> Column:
    """Inclusive time range; NULL times fail."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.between(ts_literal(start), ts_literal(end))


def daypart_flag(ts: str | Column, part: str) -> Column:
    """1 when the hour of `ts` lies in the named part of the day, else 0."""
    hours = dict(DAYPARTS)[part]
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.when(F.hour(col).isin(*hours), 1).otherwise(0)


def daypart_name(ts: str | Column) -> Column:
    """Name of the part of the day of `ts`; NULL for a NULL time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(col)
    expr = None
    for name, hours in DAYPARTS:
        expr = (F.when(hour.isin(*hours), F.lit(name)) if expr is None
                else expr.when(hour.isin(*hours), F.lit(name)))
    return expr


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday by calendar date (Spark numbers Sunday 1, Saturday 7)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(col).isin(1, 7)


def member_days(start: str | Column, as_of: date) -> Column:
    """Whole days from `start` to `as_of`; negative when start is later, NULL stays NULL."""
    col = F.col(start) if isinstance(start, str) else start
    return F.datediff(F.lit(as_of), col)


def gender_flags(gender: str = "gender") -> list[Column]:
    """f_male, f_female, f_genderless; NULL or another code gives three zeros."""
    g = F.col(gender)
    return [
        F.when(g == 1, 1).otherwise(0).alias("f_male"),
        F.when(g == 2, 1).otherwise(0).alias("f_female"),
        F.when(g == 0, 1).otherwise(0).alias("f_genderless"),
    ]


def age_band_flags(age: str = "age", prefix: str = "f_age_") -> list[Column]:
    """One 0/1 flag per inclusive decade 10-19 .. 70-79 plus `<prefix>others`
    for NULL or any other age. Exactly one flag is 1 per row."""
    a = F.col(age)
    flags = [F.when(a.between(lo, hi), 1).otherwise(0).alias(f"{prefix}{lo}_{hi}")
             for lo, hi in AGE_BANDS]
    lo_all, hi_all = AGE_BANDS[0][0], AGE_BANDS[-1][1]
    flags.append(F.when(a.isNull() | ~a.between(lo_all, hi_all), 1).otherwise(0)
                 .alias(f"{prefix}others"))
    return flags


def age_band_name(age: str = "age") -> Column:
    """Band label of an age: '10_19' .. '70_79' or 'others'."""
    a = F.col(age)
    expr = None
    for lo, hi in AGE_BANDS:
        label = F.lit(f"{lo}_{hi}")
        expr = F.when(a.between(lo, hi), label) if expr is None else expr.when(a.between(lo, hi), label)
    return expr.otherwise(F.lit("others"))


def line_amount() -> Column:
    """Spend of a receipt line: unit price paid times quantity (NULL if either is)."""
    return F.col("discount_price") * F.col("quantity")


def cents(amount: Column) -> Column:
    """An exact DECIMAL amount as whole cents."""
    return (amount * 100).cast("long")


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den for integers, rounded half away from zero to `places`.

    Computed in exact integer arithmetic, so ties such as 29/200 round the
    same way on every engine; NULL when den is 0 or either side is NULL.
    """
    scale = 10 ** places
    n = F.abs(num.cast("long"))
    # A zero denominator is swapped for 1 so no branch divides by zero; the
    # result is nulled below.
    d = F.when(den == 0, F.lit(1)).otherwise(F.abs(den.cast("long")))
    top = n * (2 * scale) + d
    quotient = ((top - top % (d * 2)) / (d * 2)).cast("long")
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    return F.when(den == 0, F.lit(None)).otherwise(sign * quotient / F.lit(float(scale)))


def share(num: Column, den: Column, places: int = 2) -> Column:
    """Rounded share that is 0 when the denominator is 0."""
    return F.coalesce(round_ratio(num, den, places), F.lit(0.0))
