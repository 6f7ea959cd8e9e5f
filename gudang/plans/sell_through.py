"""Sales against stock for single products, which the warehouse's brand facts no longer tell apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.measures import REVENUE_SUM, stock_days, zero_if_null
from gudang.functions.parse import date_lit
from gudang.functions.text import blank_to_null, trim_ws
from gudang.operators.cleaning import distinct_lines, typed_sales_lines, typed_stock_lines
from gudang.operators.merges import SALES_KEY, STOCK_KEY
from gudang.operators.requests import last_request_of_file, snapshot_dates
from gudang.plans.periods import FALLBACK_SNAPSHOT_DATE, Windows, as_date
from gudang.sources.tables import Tables

# The dates that the packaged job compares: the newest extracts end there.
SALES_UNTIL = dt.date(2026, 12, 31)
STOCK_ON = dt.date(2026, 12, 27)

UNITS = {"new_stock": "new_units", "error_new_units": "error_units", "demo_units": "demo_units"}


def counted_lines(lines: DataFrame, upload_requests: DataFrame, upload_type: str, key: tuple[str, ...], sums: dict[str, str]) -> DataFrame:
    """Sums per product over the lines that stand behind the loaded facts.

    A load keeps a fact from the last request that holds its key, so lines of
    any other file with that key don't count.  Lines are summed per key, file
    and product first; what is compared per key is then small.
    """
    product = ["product_code", "product_name"]
    per_file = lines.join(last_request_of_file(upload_requests, upload_type), "source_file").groupBy(*key, "file_order", product[0]).agg(
        F.max(product[1]).alias(product[1]), *[F.sum(c).alias(name) for name, c in sums.items()]
    )
    last = F.max("file_order").over(Window.partitionBy(*key))
    return per_file.withColumn("last", last).where("file_order = last").select(*product, *sums)


def product_sell_through(
    sales_extract: DataFrame, stock_extract: DataFrame, upload_requests: DataFrame, d, k, fallback: dt.date = FALLBACK_SNAPSHOT_DATE
) -> DataFrame:
    """Month-to-date sales on ``d`` and stock on ``k`` of every product that has either.

    Products are told apart by their trimmed code; lines without one share a
    row with a null code.
    """
    d = as_date(d)
    code = blank_to_null(trim_ws("product_code"))
    # Lines outside the month and files of other snapshots leave before anything is shuffled.
    sales = distinct_lines(typed_sales_lines(sales_extract, extra=("product_name",)).where(F.col("kept") & Windows(d).in_mtd(F.col("sale_date"))))
    sold = counted_lines(sales.withColumn("product_code", code), upload_requests, "sales", SALES_KEY, {"mtd_qty": "qty", "mtd_revenue": "revenue"})

    dated = snapshot_dates(upload_requests, stock_extract, fallback).where(F.col("snapshot_date") == date_lit(as_date(k)))
    files = dated.select(F.col("file_name").alias("source_file"), F.col("snapshot_date").alias("stock_date"))
    stock = distinct_lines(typed_stock_lines(stock_extract.join(files, "source_file", "left_semi"), extra=("product_code", "product_name")).where("kept"))
    held = counted_lines(stock.join(files, "source_file").withColumn("product_code", code), upload_requests, "stock", STOCK_KEY, UNITS)

    totals = sold.unionByName(held, allowMissingColumns=True).groupBy("product_code").agg(
        F.max("product_name").alias("product_name"), zero_if_null(F.sum("mtd_qty"), "bigint").alias("mtd_qty"),
        zero_if_null(F.sum("mtd_revenue"), REVENUE_SUM).alias("mtd_revenue"), *[zero_if_null(F.sum(u), "bigint").alias(u) for u in UNITS],
    )
    return totals.withColumn("stock_volume", sum(F.col(u) for u in UNITS)).withColumn("stock_days", stock_days("stock_volume", "mtd_qty", F.lit(d.day)))


def product_sell_through_job(spark: SparkSession, tables_dir: str, until=SALES_UNTIL, stock_on=STOCK_ON) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_sell_through(t.sales_extract, t.stock_extract, t.upload_requests, until, stock_on)
