"""Brand scorecard: day, month to date, same period last month, stock, cover, growth.

All sales figures come from one scan of ``fact_sales`` limited to the date
range that holds the three windows (the range reaches the Parquet reader as
pushed filters), aggregated per brand id with conditional sums.  Stock comes
from one snapshot date of ``fact_stock``.  Only the aggregated rows (at most
one per brand) are joined with the brand dimension, ranked and totalled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.measures import REVENUE_SUM, growth_rate, stock_days, sum_when, zero_if_null
from gudang.functions.parse import date_lit
from gudang.plans.periods import REPORT_DATE, SNAPSHOT_DATE, Windows, as_date
from gudang.sources.tables import Tables

TOTAL_LABEL = "GRAND TOTAL"

SALES_MEASURES = ("day_qty", "day_revenue", "mtd_qty", "mtd_revenue", "sp_qty", "sp_revenue")
STOCK_MEASURES = ("new_stock", "error_new_units", "demo_units", "stock_volume")
REPORT_COLUMNS = (
    "brand", "is_total", "position", *SALES_MEASURES, *STOCK_MEASURES, "stock_days", "growth_rate",
)


def _measure_type(name: str) -> str:
    return REVENUE_SUM if name.endswith("revenue") else "bigint"


def sales_by_brand_id(fact_sales: DataFrame, d: dt.date) -> DataFrame:
    """Per brand id: the six window sums and whether it sold on ``d`` or month to date."""
    w = Windows(d)
    sd = F.col("sale_date")
    rows = fact_sales.where(w.scan_range(sd)).where(w.any_window(sd))
    return rows.groupBy("brand_id").agg(
        sum_when(w.in_day(sd), "day_qty", "bigint").alias("day_qty"),
        sum_when(w.in_day(sd), "day_revenue", REVENUE_SUM).alias("day_revenue"),
        sum_when(w.in_mtd(sd), "day_qty", "bigint").alias("mtd_qty"),
        sum_when(w.in_mtd(sd), "day_revenue", REVENUE_SUM).alias("mtd_revenue"),
        sum_when(w.in_sp(sd), "day_qty", "bigint").alias("sp_qty"),
        sum_when(w.in_sp(sd), "day_revenue", REVENUE_SUM).alias("sp_revenue"),
        F.bool_or(w.in_mtd(sd)).alias("in_sales"),
    )


def stock_by_brand_id(fact_stock: DataFrame, k: dt.date) -> DataFrame:
    """Per brand id: the four stock sums on snapshot date ``k`` (exact date, not as-of)."""
    return (
        fact_stock.where(F.col("stock_date") == date_lit(k))
        .groupBy("brand_id")
        .agg(
            F.sum("new_stock").alias("new_stock"),
            zero_if_null(F.sum(F.coalesce("error_new_units", F.lit(0))), "bigint").alias("error_new_units"),
            F.sum("demo_units").alias("demo_units"),
            F.sum("stock_volume").alias("stock_volume"),
        )
        .withColumn("in_stock", F.lit(True))
    )


def _name_brands(by_id: DataFrame, dim_brand: DataFrame) -> DataFrame:
    # dim_brand is bounded (the set of brands does not grow with the data).
    names = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    return by_id.join(names, "brand_id")


def brand_period_sales(fact_sales: DataFrame, dim_brand: DataFrame, d: dt.date) -> DataFrame:
    """Quantity and revenue per brand for day, month to date and same period, one pass."""
    return _name_brands(sales_by_brand_id(fact_sales, d), dim_brand).select("brand", *SALES_MEASURES)


def brand_stock(fact_stock: DataFrame, dim_brand: DataFrame, k: dt.date) -> DataFrame:
    """New, error, demo and total units per brand on snapshot date ``k``."""
    return _name_brands(stock_by_brand_id(fact_stock, k), dim_brand).select("brand", *STOCK_MEASURES)


def _listed_brands(fact_sales, fact_stock, dim_brand, d, k) -> DataFrame:
    """Brands with sales on ``d`` or month to date, or stock on ``k``, with all measures."""
    sales = sales_by_brand_id(fact_sales, d)
    stock = stock_by_brand_id(fact_stock, k)
    joined = sales.join(stock, "brand_id", "full_outer").where(
        F.coalesce("in_sales", F.lit(False)) | F.coalesce("in_stock", F.lit(False))
    )
    filled = joined.select(
        "brand_id",
        F.coalesce("in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("in_stock", F.lit(False)).alias("in_stock"),
        *[zero_if_null(m, _measure_type(m)).alias(m) for m in (*SALES_MEASURES, *STOCK_MEASURES)],
    )
    return _name_brands(filled, dim_brand)


def brand_universe(fact_sales, fact_stock, dim_brand, d, k) -> DataFrame:
    """The brands a brand report lists, with which condition holds."""
    return _listed_brands(fact_sales, fact_stock, dim_brand, d, k).select("brand", "in_sales", "in_stock")


def _with_ratios(df: DataFrame, d: dt.date) -> DataFrame:
    return df.withColumn("stock_days", stock_days("stock_volume", "mtd_qty", F.lit(d.day))).withColumn(
        "growth_rate", growth_rate("mtd_revenue", "sp_revenue")
    )


def rank_brands_of(listed: DataFrame) -> DataFrame:
    """Position 1..n by month-to-date revenue descending, then brand by code point.

    The window has no partition key: it ranks at most one row per brand.
    """
    order = Window.orderBy(F.col("mtd_revenue").desc(), F.col("brand").asc())
    return listed.withColumn("position", F.row_number().over(order))


def grand_total_of(details: DataFrame, d: dt.date) -> DataFrame:
    """One total row over the detail rows; a global aggregate, so present when empty."""
    sums = details.agg(
        *[zero_if_null(F.sum(m), _measure_type(m)).alias(m) for m in (*SALES_MEASURES, *STOCK_MEASURES)],
        (F.count(F.lit(1)) + 1).cast("int").alias("position"),
    )
    return _with_ratios(sums, d)


def brand_report(fact_sales, fact_stock, dim_brand, d, k) -> DataFrame:
    """Detail rows per listed brand plus the GRAND TOTAL row, with positions."""
    d, k = as_date(d), as_date(k)
    listed = _listed_brands(fact_sales, fact_stock, dim_brand, d, k)
    details = _with_ratios(rank_brands_of(listed), d).withColumn("is_total", F.lit(False))
    total = (
        grand_total_of(listed, d)
        .withColumn("brand", F.lit(TOTAL_LABEL))
        .withColumn("is_total", F.lit(True))
    )
    cols = list(REPORT_COLUMNS)
    return details.select(*cols).unionByName(total.select(*cols))


def brand_grand_total(fact_sales, fact_stock, dim_brand, d, k) -> DataFrame:
    d, k = as_date(d), as_date(k)
    listed = _listed_brands(fact_sales, fact_stock, dim_brand, d, k)
    return grand_total_of(listed, d).select(*SALES_MEASURES, *STOCK_MEASURES, "stock_days", "growth_rate")


def rank_brands(fact_sales, fact_stock, dim_brand, d, k) -> DataFrame:
    listed = _listed_brands(fact_sales, fact_stock, dim_brand, as_date(d), as_date(k))
    return rank_brands_of(listed).select("brand", "mtd_revenue", "position")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, tables_dir) with the reporting dates.


def brand_period_sales_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return brand_period_sales(t.fact_sales, t.dim_brand, as_date(report_date))


def brand_stock_job(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return brand_stock(t.fact_stock, t.dim_brand, as_date(snapshot_date))


def brand_universe_job(spark, tables_dir, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return brand_universe(t.fact_sales, t.fact_stock, t.dim_brand, as_date(report_date), as_date(snapshot_date))


def brand_grand_total_job(spark, tables_dir, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return brand_grand_total(t.fact_sales, t.fact_stock, t.dim_brand, report_date, snapshot_date)


def rank_brands_job(spark, tables_dir, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return rank_brands(t.fact_sales, t.fact_stock, t.dim_brand, report_date, snapshot_date)


def brand_report_job(spark, tables_dir, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return brand_report(t.fact_sales, t.fact_stock, t.dim_brand, report_date, snapshot_date)
