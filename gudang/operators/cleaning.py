"""Cleaning extract lines and preparing per-file batches.

Line cleaning is a pure projection (no shuffle).  Extract copies of a line
(a file that landed twice) share ``(source_file, source_row)`` and are
dropped with one shuffle on that key, which spreads evenly whatever the
file sizes.  Batches are then one aggregation per (file, date, store,
brand) with map-side partial aggregation, so a flagship store or a huge
file is pre-aggregated before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.functions.measures import zero_if_null
from gudang.functions.parse import (
    parse_quantity, parse_revenue, parse_sale_date, parse_store_id,
)
from gudang.functions.text import (
    collapse_ws, contains_keyword, default_store_name, extract_brand, normalize_brand, strip_category_prefix,
    trim_ws,
)
from gudang.operators.requests import drop_invalid_files, snapshot_dates

CATEGORY_KEYWORD = "laptop"

# Stock statuses routed into each stock bucket (exact, case-sensitive).
NEW_STATUSES = ("1-New",)
ERROR_NEW_STATUSES = ("5-Error (New)",)
DEMO_STATUSES = ("3-Show", "7-Show (Sample)")


def distinct_lines(extract: DataFrame, columns=None) -> DataFrame:
    """One row per (source_file, source_row): copies of a landed file count once.

    With ``columns`` only those columns (plus the line key) are carried
    through the de-duplication shuffle.  (A ``distinct`` over all carried
    columns gives the same rows, since copies are equal, but measured slower
    than keying on the two line columns.)  The line number comes first in the
    key: Spark sorts by it, and numbers differ sooner than file names, which
    share their beginning.
    """
    if columns is not None:
        extract = extract.select("source_file", "source_row", *columns)
    return extract.dropDuplicates(["source_row", "source_file"])


def distinct_measures(lines: DataFrame, texts: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Typed lines without their copies, with only the line key, ``texts`` and ``measures``.

    Copies are equal, so all that is no number can be part of the key.  Spark
    then finds copies by hashing and need not sort the lines.
    """
    return lines.groupBy("source_row", "source_file", *texts).agg(*[F.first(m).alias(m) for m in measures])


SALES_LINE_COLUMNS = (
    "date_text", "id_store", "store_name", "main_category", "sub_category", "brand_name", "quantity",
    "revenue", "product_code",
)
STOCK_LINE_COLUMNS = (
    "id_store", "store_name", "main_category", "sub_category", "product_name", "inventory_status", "quantity",
)


def clean_sales_lines(sales_extract: DataFrame, keyword: str = CATEGORY_KEYWORD) -> DataFrame:
    """Typed, cleaned sales lines with the category and key checks as flags."""
    return typed_sales_lines(distinct_lines(sales_extract, SALES_LINE_COLUMNS), keyword)


def typed_sales_lines(lines: DataFrame, keyword: str = CATEGORY_KEYWORD, extra: tuple[str, ...] = ()) -> DataFrame:
    """The same for lines that may hold copies; copies stay equal.  Columns in ``extra`` are kept as they are."""
    laptop = contains_keyword("main_category", keyword) & contains_keyword("sub_category", keyword)
    # The brand's white space is collapsed once here; the rule below reads it several times.
    lines = lines.withColumn("_brand", collapse_ws("brand_name"))
    typed = lines.select(
        "source_file",
        "source_row",
        parse_sale_date("date_text").alias("sale_date"),
        parse_store_id("id_store").alias("id_store"),
        default_store_name(trim_ws("store_name")).alias("store_name"),
        normalize_brand("_brand", collapsed=True).alias("brand"),
        parse_quantity("quantity").alias("qty"),
        parse_revenue("revenue").alias("revenue"),
        laptop.alias("laptop"),
        trim_ws("product_code").alias("product_code"),
        F.col("date_text").alias("raw_date"),
        F.col("id_store").alias("raw_store"),
        *extra,
    )
    return typed.withColumn(
        "kept", F.col("laptop") & F.col("sale_date").isNotNull() & F.col("id_store").isNotNull()
    )


CLEAN_SALES_COLUMNS = (
    "source_file", "source_row", "sale_date", "id_store", "store_name", "brand", "qty", "revenue",
    "laptop", "kept",
)


def stock_bucket(status) -> F.Column:
    """'new', 'error', 'demo' or 'none' for a raw stock status (trimmed, exact)."""
    s = trim_ws(status)
    return (
        F.when(s.isin(*NEW_STATUSES), "new")
        .when(s.isin(*ERROR_NEW_STATUSES), "error")
        .when(s.isin(*DEMO_STATUSES), "demo")
        .otherwise("none")
    )


def clean_stock_lines(stock_extract: DataFrame, keyword: str = CATEGORY_KEYWORD) -> DataFrame:
    """Typed, cleaned stock lines with categories, brand, status buckets and keep flag."""
    return typed_stock_lines(distinct_lines(stock_extract, STOCK_LINE_COLUMNS), keyword)


def typed_stock_lines(lines: DataFrame, keyword: str = CATEGORY_KEYWORD, extra: tuple[str, ...] = ()) -> DataFrame:
    """The same for lines that may hold copies; copies stay equal.  Columns in ``extra`` are kept as they are."""
    lines = lines.withColumn("_product", collapse_ws("product_name"))
    bucket = stock_bucket("inventory_status")
    qty = parse_quantity("quantity")
    typed = lines.select(
        "source_file",
        "source_row",
        parse_store_id("id_store").alias("id_store"),
        default_store_name(trim_ws("store_name")).alias("store_name"),
        strip_category_prefix("main_category").alias("main_category"),
        strip_category_prefix("sub_category").alias("sub_category"),
        extract_brand("_product", collapsed=True).alias("brand"),
        qty.alias("qty"),
        F.when(bucket == "new", qty).otherwise(0).cast("bigint").alias("new_units"),
        F.when(bucket == "error", qty).otherwise(0).cast("bigint").alias("error_units"),
        F.when(bucket == "demo", qty).otherwise(0).cast("bigint").alias("demo_units"),
        *extra,
    )
    laptop = contains_keyword("main_category", keyword) & contains_keyword("sub_category", keyword)
    return typed.withColumn("laptop", laptop).withColumn(
        "kept", F.col("laptop") & F.col("id_store").isNotNull()
    )


def kept_sales_lines(sales_extract: DataFrame, upload_requests: DataFrame | None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines a sales load keeps: valid files, laptop category, date and store parsed.

    Without ``upload_requests`` no file is dropped for its header.
    """
    # Only lines that stay are shuffled to remove their copies.
    lines = distinct_lines(typed_sales_lines(sales_extract, extra=extra).where("kept"))
    if upload_requests is None:
        return lines
    return drop_invalid_files(lines, upload_requests, "sales")


def prepare_sales_batch(sales_extract: DataFrame, upload_requests: DataFrame | None) -> DataFrame:
    """Daily batch per (file, date, store, brand), as the sales loader prepares it.

    Quantity and revenue are summed (returns are negative); the store name is
    that of the group's highest line number.
    """
    kept = typed_sales_lines(sales_extract).where("kept")
    lines = distinct_measures(kept, ("sale_date", "id_store", "brand", "store_name"), ("qty", "revenue"))
    return daily_totals(lines if upload_requests is None else drop_invalid_files(lines, upload_requests, "sales"))


def daily_totals(lines: DataFrame, *more_keys: str) -> DataFrame:
    """Typed sales lines summed per file, date, store, brand and ``more_keys``."""
    return lines.groupBy("source_file", "sale_date", "id_store", "brand", *more_keys).agg(
        F.max_by("store_name", "source_row").alias("store_name"),
        zero_if_null(F.sum("qty"), "bigint").alias("day_qty"),
        zero_if_null(F.sum("revenue"), "decimal(18,2)").alias("day_revenue"),
    )


SALES_BATCH_COLUMNS = ("source_file", "sale_date", "id_store", "brand", "store_name", "day_qty", "day_revenue")


def prepare_stock_batch(
    stock_extract: DataFrame, upload_requests: DataFrame, fallback: dt.date, check_headers: bool = True
) -> DataFrame:
    """Snapshot batch per (file, snapshot date, store, brand) with buckets and volume.

    Lines with an unlisted status add 0 to every bucket but still form their
    group, so the brand still appears.
    """
    kept = distinct_measures(
        typed_stock_lines(stock_extract).where("kept"), ("id_store", "brand", "store_name"), ("new_units", "error_units", "demo_units")
    )
    if check_headers:
        kept = drop_invalid_files(kept, upload_requests, "stock")
    dates = snapshot_dates(upload_requests, stock_extract, fallback).select(
        F.col("file_name").alias("source_file"), F.col("snapshot_date").alias("stock_date")
    )
    grouped = kept.groupBy("source_file", "id_store", "brand").agg(
        F.max_by("store_name", "source_row").alias("store_name"),
        zero_if_null(F.sum("new_units"), "bigint").alias("new_stock"),
        zero_if_null(F.sum("error_units"), "bigint").alias("error_new_units"),
        zero_if_null(F.sum("demo_units"), "bigint").alias("demo_units"),
    )
    # One snapshot date per file: joined after aggregation, on a per-file table.
    return grouped.join(dates, "source_file").select(
        "source_file", "stock_date", "id_store", "brand", "store_name", "new_stock", "error_new_units",
        "demo_units", (F.col("new_stock") + F.col("error_new_units") + F.col("demo_units")).alias("stock_volume"),
    )


def sales_row_rejects(sales_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """Every line the sales loader drops, with the first reason that applies."""
    lines = drop_invalid_files(clean_sales_lines(sales_extract), upload_requests, "sales")
    reason = (
        F.when(~F.col("laptop"), "category")
        .when(F.col("sale_date").isNull(), "bad_date")
        .when(F.col("id_store").isNull(), "bad_store")
    )
    return lines.where(~F.col("kept")).select(
        "source_file", "source_row", reason.alias("reason"), "raw_date", "raw_store"
    )
