"""Two-week demand of stores and brands that sell rarely.

Most days of most pairs have no sale, so a recent window says little and a
weekday pattern nothing.  A pair's forecast is its mean daily quantity over
the whole history, in which a day's weight halves with every so many days
back.  How fast is not fixed: the half-life that would have forecast the
latest windows best is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.functions.measures import zero_if_null
from gudang.functions.parse import date_lit
from gudang.operators.merges import with_natural_keys
from gudang.sources.tables import Tables

HORIZON_DAYS = 14
# Candidate half-lives in days; infinity weighs all days alike.
HALF_LIVES = (30, 60, 120, 240, 480, float("inf"))
# How many windows before the cutoff judge them.
TRIALS = 4


def expected(cutoff: dt.date, first: dt.date, half_life: float, horizon: int = HORIZON_DAYS) -> Column:
    """An aggregate: the quantity expected in ``horizon`` days after ``cutoff``, from the facts up to it."""
    total = sum(0.5 ** (age / half_life) for age in range((cutoff - first).days + 1))
    if not total:
        return F.lit(0.0)
    age = F.datediff(date_lit(cutoff), "sale_date")
    weighted = F.sum(F.when(age >= 0, F.col("day_qty") * F.pow(F.lit(0.5), age / F.lit(half_life))))
    return F.greatest(zero_if_null(weighted, "double") * horizon / total, F.lit(0.0))


def sold_after(day: dt.date, horizon: int = HORIZON_DAYS) -> Column:
    """An aggregate: the quantity sold in the ``horizon`` days after ``day``."""
    within = F.col("sale_date").between(date_lit(day + dt.timedelta(1)), date_lit(day + dt.timedelta(horizon)))
    return zero_if_null(F.sum(F.when(within, F.col("day_qty"))), "bigint")


def best_half_life(fact_sales: DataFrame, cutoff: dt.date, first: dt.date) -> float:
    """The half-life with the least squared error over the windows that end by ``cutoff``; one pass over the facts."""
    starts = [cutoff - dt.timedelta(HORIZON_DAYS * n) for n in range(1, TRIALS + 1)]
    starts = [s for s in starts if s >= first]
    if not starts:
        return HALF_LIVES[-1]
    known = fact_sales.where(F.col("sale_date") <= date_lit(cutoff)).groupBy("store_id", "brand_id")
    errors = {h: sum(F.pow(sold_after(s) - expected(s, first, h), F.lit(2)) for s in starts) for h in HALF_LIVES}
    pairs = known.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors.values())])
    sums = pairs.agg(*[F.sum(f"e{i}") for i in range(len(errors))]).first()
    return min(zip(sums, errors))[1] if sums[0] is not None else HALF_LIVES[-1]


def slow_seller_forecast(fact_sales: DataFrame, dim_store: DataFrame, dim_brand: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For every store and brand with a fact: the last two weeks' sales, their forecast, and that of the next two weeks.

    ``backtest_qty`` knows nothing of the days it forecasts.  Forecasts are
    never negative.  Facts without a store or brand in the dimensions are left
    out.
    """
    first, last = fact_sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if last is None:  # without facts any dates give the empty result
        first = last = dt.date(2000, 1, 1)
    before = last - dt.timedelta(horizon)
    by_pair = fact_sales.groupBy("store_id", "brand_id").agg(
        sold_after(before).alias("actual_qty"),
        expected(before, first, best_half_life(fact_sales, before, first)).alias("backtest_qty"),
        expected(last, first, best_half_life(fact_sales, last, first)).alias("forecast_qty"),
    )
    return with_natural_keys(by_pair, dim_store, dim_brand).select("id_store", "brand", "actual_qty", "backtest_qty", "forecast_qty")


def slow_seller_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return slow_seller_forecast(t.fact_sales, t.dim_store, t.dim_brand)
