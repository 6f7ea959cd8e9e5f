"""Daily demand forecast per store and brand, and days of stock cover from it.

The scorecard's days of cover divide stock by the month's average daily
sales.  This job learns from the last ``weeks`` weeks instead: each (store,
brand) pair's mean daily quantity, shaped by its brand's weekday pattern
over all stores, and forecasts the next ``horizon`` days with it, clipped
at zero.  Cover is then the latest snapshot's units divided by the
forecast daily rate.

Everything is grouped per (store, brand) or per brand: a profile has seven
rows and a forecast ``horizon`` rows per pair, whatever the history size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.functions.parse import date_lit
from gudang.sources.tables import Tables

WEEKS = 8
HORIZON_DAYS = 14


def weekday_profile(fact_sales: DataFrame, cutoff: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Expected net quantity per (store_id, brand_id, weekday) from the weeks up to ``cutoff``.

    A pair's level is its mean daily quantity over the whole window (days
    without sales count as 0).  Its weekday shape comes from the brand over
    all stores, where there is enough data to see one: the brand's mean on
    that weekday over its mean on any day.
    """
    start = cutoff - dt.timedelta(days=7 * weeks - 1)
    window = fact_sales.where(F.col("sale_date").between(date_lit(start), date_lit(cutoff)))
    days = 7 * weeks
    level = window.groupBy("store_id", "brand_id").agg((F.sum("day_qty") / F.lit(days)).alias("level"))
    by_dow = window.groupBy("brand_id", F.dayofweek("sale_date").alias("dow")).agg(F.sum("day_qty").alias("q"))
    brand_total = window.groupBy("brand_id").agg(F.sum("day_qty").alias("total"))
    brand_days = brand_total.select("brand_id", "total", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("dow"))
    q = F.coalesce("q", F.lit(0))
    shape = brand_days.join(by_dow, ["brand_id", "dow"], "left").select(
        "brand_id", "dow",
        F.when(F.col("total") > 0, q * F.lit(7.0) / F.col("total")).otherwise(F.lit(1.0)).alias("factor"),
    )
    dows = level.select("store_id", "brand_id", "level", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("dow"))
    return dows.join(shape, ["brand_id", "dow"], "left").select(
        "store_id", "brand_id", "dow", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("mean_qty")
    )


def forecast_demand(
    fact_sales: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS, weeks: int = WEEKS,
    stocked: DataFrame | None = None,
) -> DataFrame:
    """Forecast quantity per (store_id, brand_id, forecast_date) for the days after ``cutoff``.

    Covers every pair that ever sold up to ``cutoff`` and those of
    ``stocked``; without a sale in the last ``weeks`` the forecast is 0.
    """
    profile = weekday_profile(fact_sales, cutoff, weeks)
    pairs = fact_sales.where(F.col("sale_date") <= date_lit(cutoff)).select("store_id", "brand_id")
    if stocked is not None:
        pairs = pairs.unionByName(stocked.select("store_id", "brand_id"))
    pairs = pairs.distinct()
    first, last = cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon)
    days = pairs.select(
        "store_id", "brand_id", F.explode(F.sequence(date_lit(first), date_lit(last))).alias("forecast_date")
    ).withColumn("dow", F.dayofweek("forecast_date"))
    joined = days.join(profile, ["store_id", "brand_id", "dow"], "left")
    return joined.select(
        "store_id", "brand_id", "forecast_date",
        F.greatest(F.coalesce("mean_qty", F.lit(0.0)), F.lit(0.0)).cast("double").alias("forecast_qty"),
    )


def forecast_with_cover(
    fact_sales, fact_stock, dim_store, dim_brand, cutoff: dt.date | None = None,
    horizon: int = HORIZON_DAYS, weeks: int = WEEKS,
) -> DataFrame:
    """Forecast rows with the latest snapshot's units and the cover they give at the forecast rate.

    ``cutoff`` defaults to the newest sales date; the snapshot is the newest
    one on or before it.
    """
    if cutoff is None:
        cutoff = fact_sales.agg(F.max("sale_date")).first()[0]
    if cutoff is None:
        schema = (
            "id_store bigint, brand string, forecast_date date, forecast_qty double, "
            "stock_volume bigint, cover_days double"
        )
        return fact_sales.sparkSession.createDataFrame([], schema)
    snap = fact_stock.where(F.col("stock_date") <= date_lit(cutoff)).agg(F.max("stock_date")).first()[0]
    stock = (
        fact_stock.where(F.col("stock_date") == date_lit(snap)).groupBy("store_id", "brand_id").agg(
            F.sum("stock_volume").alias("stock_volume")
        )
        if snap is not None
        else fact_stock.limit(0).select("store_id", "brand_id", "stock_volume")
    )
    fc = forecast_demand(fact_sales, cutoff, horizon, weeks, stock)
    rate = fc.groupBy("store_id", "brand_id").agg((F.sum("forecast_qty") / F.lit(horizon)).alias("rate"))
    cover = rate.join(stock, ["store_id", "brand_id"], "left").select(
        "store_id", "brand_id",
        F.coalesce("stock_volume", F.lit(0)).cast("bigint").alias("stock_volume"),
        F.when(F.col("rate") > 0, F.coalesce("stock_volume", F.lit(0)) / F.col("rate")).alias("cover_days"),
    )
    stores = dim_store.select(F.col("id").alias("store_id"), "id_store")
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    return (
        fc.join(cover, ["store_id", "brand_id"])
        .join(stores, "store_id")
        .join(brands, "brand_id")
        .select("id_store", "brand", "forecast_date", "forecast_qty", "stock_volume", "cover_days")
    )


def forecast_error(fact_sales: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS, weeks: int = WEEKS):
    """Held-out check: RMSE of the forecast and of a zero forecast over the ``horizon`` days after ``cutoff``.

    Days without sales count as 0, and so does the forecast of a pair that never sold before.
    """
    fc = forecast_demand(fact_sales, cutoff, horizon, weeks)
    last = cutoff + dt.timedelta(days=horizon)
    actual = fact_sales.where(
        F.col("sale_date").between(date_lit(cutoff + dt.timedelta(days=1)), date_lit(last))
    ).groupBy("store_id", "brand_id", F.col("sale_date").alias("forecast_date")).agg(F.sum("day_qty").alias("qty"))
    scored = fc.join(actual, ["store_id", "brand_id", "forecast_date"], "full_outer").select(
        F.coalesce("forecast_qty", F.lit(0.0)).alias("forecast_qty"), F.coalesce("qty", F.lit(0)).cast("double").alias("qty")
    )
    row = scored.agg(
        F.sqrt(F.avg((F.col("forecast_qty") - F.col("qty")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("qty") ** 2)).alias("zero_rmse"),
    ).first()
    return row.rmse, row.zero_rmse


def forecast_accuracy(
    fact_sales: DataFrame, dim_brand: DataFrame, cutoff: dt.date | None = None,
    horizon: int = HORIZON_DAYS, weeks: int = WEEKS,
) -> DataFrame:
    """Per brand, held-out error of the forecast against the two simple rates it replaces.

    Trains on history up to ``cutoff`` (default: ``horizon`` days before the
    newest sales date) and scores the next ``horizon`` days per store and
    brand (days without sales count as 0): RMSE of the forecast, of a zero
    forecast, and of the month-to-date average daily rate the scorecard's
    days of cover use.
    """
    if cutoff is None:
        newest = fact_sales.agg(F.max("sale_date")).first()[0]
        if newest is None:
            schema = (
                "brand string, cutoff date, pairs bigint, days bigint, rmse_forecast double, "
                "rmse_zero double, rmse_month_average double"
            )
            return fact_sales.sparkSession.createDataFrame([], schema)
        cutoff = newest - dt.timedelta(days=horizon)
    fc = forecast_demand(fact_sales, cutoff, horizon, weeks)
    month = fact_sales.where(F.col("sale_date").between(date_lit(cutoff.replace(day=1)), date_lit(cutoff)))
    month_rate = month.groupBy("store_id", "brand_id").agg(
        (F.sum("day_qty") / F.lit(cutoff.day)).alias("month_rate")
    )
    first, last = cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon)
    actual = fact_sales.where(F.col("sale_date").between(date_lit(first), date_lit(last))).groupBy(
        "store_id", "brand_id", F.col("sale_date").alias("forecast_date")
    ).agg(F.sum("day_qty").alias("qty"))
    scored = (
        fc.join(actual, ["store_id", "brand_id", "forecast_date"], "full_outer")
        .join(month_rate, ["store_id", "brand_id"], "left")
        .select(
            "store_id", "brand_id", F.coalesce("forecast_qty", F.lit(0.0)).alias("forecast_qty"),
            F.coalesce("qty", F.lit(0)).cast("double").alias("qty"),
            F.coalesce("month_rate", F.lit(0.0)).cast("double").alias("month_rate"),
        )
    )
    per_brand = scored.groupBy("brand_id").agg(
        F.count_distinct("store_id").alias("pairs"),
        F.count(F.lit(1)).alias("days"),
        F.sqrt(F.avg((F.col("forecast_qty") - F.col("qty")) ** 2)).alias("rmse_forecast"),
        F.sqrt(F.avg(F.col("qty") ** 2)).alias("rmse_zero"),
        F.sqrt(F.avg((F.col("month_rate") - F.col("qty")) ** 2)).alias("rmse_month_average"),
    )
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    return per_brand.join(brands, "brand_id").select(
        "brand", date_lit(cutoff).alias("cutoff"), "pairs", "days", "rmse_forecast", "rmse_zero",
        "rmse_month_average",
    )


def forecast_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_accuracy(t.fact_sales, t.dim_brand)


def brand_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_with_cover(t.fact_sales, t.fact_stock, t.dim_store, t.dim_brand)
