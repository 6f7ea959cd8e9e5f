"""Report measures, rounding and display formats as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gudang.functions.text import _col

REVENUE_SUM = "decimal(28,2)"


def zero(type_name: str) -> Column:
    return F.lit(0).cast(type_name)


def zero_if_null(c, type_name: str) -> Column:
    return F.coalesce(_col(c).cast(type_name), zero(type_name))


def sum_when(cond: Column, value, type_name: str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, 0 when there are none."""
    return zero_if_null(F.sum(F.when(cond, _col(value))), type_name)


def stock_days(stock_volume, mtd_qty, day_of_month) -> Column:
    """Days of stock cover: volume / (month-to-date quantity / days elapsed).

    0 when the month-to-date quantity is 0; signs pass through.
    """
    q = _col(mtd_qty).cast("double")
    rate = q / _col(day_of_month).cast("double")
    return F.when(q == 0, F.lit(0.0)).otherwise(_col(stock_volume).cast("double") / rate)


def growth_rate(current, previous) -> Column:
    """(current - previous) / previous as a fraction; 0 when previous is 0."""
    p = _col(previous)
    return F.when(p == 0, F.lit(0.0)).otherwise(
        (_col(current) - p).cast("double") / p.cast("double")
    )


def round_half_up(c) -> Column:
    """Whole units, halves away from zero (2.5 -> 3, -2.5 -> -3); null stays null."""
    return F.round(_col(c), 0).cast("bigint")


def format_grouped(c) -> Column:
    """Whole number with ``.`` between groups of three digits; null gives empty text."""
    return F.coalesce(F.translate(F.format_number(_col(c), 0), ",", "."), F.lit(""))


def rupiah_label(c) -> Column:
    """``Rp `` followed by the grouped whole number."""
    return F.concat(F.lit("Rp "), format_grouped(c))


def format_percent(c) -> Column:
    """A fraction as a percentage with two decimals and a decimal comma (12.345 -> 1234,50%)."""
    text = F.translate(F.format_number(_col(c) * 100, 2), ".,", ",")
    return F.coalesce(F.concat(text, F.lit("%")), F.lit(""))
