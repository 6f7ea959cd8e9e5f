"""Jobs over the landed extract lines: cleaning views, profiles and quality checks.

These jobs read the raw extract tables (every field text, as in the file)
and the upload queue.  They share the cleaning rules of the loaders, so a
profile always agrees with what a load would keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.parse import first_eight_digit_date, parse_quantity, parse_store_id
from gudang.functions.text import (
    contains_keyword, extract_brand, normalize_brand, normalized_name_key, strip_category_prefix, trim_ws,
)
from gudang.operators import cleaning as C
from gudang.operators.graph import connected_components
from gudang.operators.requests import (
    last_request_of_file, require_columns, snapshot_dates,
)
from gudang.plans.periods import FALLBACK_SNAPSHOT_DATE
from gudang.session import work_folder
from gudang.sources.tables import Tables

# Lines dated more than this many days before their file are late.
LATE_AFTER_DAYS = 31


def normalize_brand_profile(sales_extract: DataFrame) -> DataFrame:
    """Every raw brand spelling (null included) with its canonical brand and line count."""
    lines = C.distinct_lines(sales_extract, ["brand_name"])
    return lines.groupBy(F.col("brand_name").alias("raw_brand")).agg(F.count(F.lit(1)).alias("lines")).select(
        "raw_brand", normalize_brand("raw_brand").alias("brand"), "lines"
    )


def extract_brand_profile(stock_extract: DataFrame) -> DataFrame:
    """Every distinct stock product name with the brand the stock loader reads from it."""
    lines = C.distinct_lines(stock_extract, ["product_name"])
    return lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "product_name", extract_brand("product_name").alias("brand"), "lines"
    )


def category_labels(stock_extract: DataFrame) -> DataFrame:
    """Every raw stock category label with its cleaned form and laptop flag."""
    raw = stock_extract.select(F.col("main_category").alias("raw_category")).unionByName(
        stock_extract.select(F.col("sub_category").alias("raw_category"))
    ).where(F.col("raw_category").isNotNull()).distinct()
    cleaned = strip_category_prefix("raw_category")
    return raw.select("raw_category", cleaned.alias("cleaned"), contains_keyword(cleaned).alias("is_laptop"))


def stock_status_buckets(stock_extract: DataFrame) -> DataFrame:
    """How each raw stock status routes units, with the lines and units involved."""
    lines = C.distinct_lines(stock_extract, ["inventory_status", "quantity"])
    return (
        lines.groupBy(F.col("inventory_status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(parse_quantity("quantity")).alias("units"))
        .select("raw_status", C.stock_bucket("raw_status").alias("bucket"), "lines", "units")
    )


def latest_store_name(sales_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """The one name a sales load keeps per store id.

    Within a file: the group with the greatest (sale_date, brand) names the
    store; across files the file requested last wins, even with older dates.
    """
    batch = C.prepare_sales_batch(sales_extract, upload_requests)
    per_file = batch.groupBy("source_file", "id_store").agg(
        F.max_by("store_name", F.struct("sale_date", "brand")).alias("store_name")
    )
    order = last_request_of_file(upload_requests, "sales")
    return (
        per_file.join(order, "source_file")
        .groupBy("id_store")
        .agg(F.max_by(F.struct("store_name", "source_file"), "file_order").alias("w"))
        .select("id_store", "w.store_name", "w.source_file")
    )


def resolve_surrogate_keys(batch: DataFrame, dim_store: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Attach stored ids to batch rows; unknown stores and brands keep null ids."""
    stores = dim_store.select(F.col("id_store").alias("sid"), F.col("id").alias("store_id"))
    brands = dim_brand.select(F.col("brand").alias("b"), F.col("id").alias("brand_id"))
    return (
        batch.join(stores, batch["id_store"].cast("bigint") == stores["sid"], "left")
        .join(brands, batch["brand"] == brands["b"], "left")
        .select("source_file", "sale_date", "id_store", "brand", "store_id", "brand_id")
    )


def approx_distinct_products(sales_extract: DataFrame, upload_requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact kept lines and an estimate of distinct product codes per brand (HyperLogLog++)."""
    kept = C.kept_sales_lines(sales_extract, upload_requests)
    code = F.when(F.col("product_code") != "", F.col("product_code"))
    return kept.groupBy("brand").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct(code, rsd).cast("double").alias("distinct_products"),
    )


def late_sales_lines(sales_extract: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file: how far its lines' sale dates lie behind the date in its name."""
    lines = C.clean_sales_lines(sales_extract).where(F.col("sale_date").isNotNull())
    late = F.col("sale_date") < F.date_sub(first_eight_digit_date("source_file"), late_after_days)
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.min("sale_date").alias("earliest_sale_date"),
    )
    # The file date depends on the file name only, so it is derived after grouping.
    file_date = first_eight_digit_date("source_file")
    return per_file.select(
        "source_file",
        file_date.alias("file_date"),
        "lines",
        F.datediff(file_date, F.col("earliest_sale_date")).alias("max_lag_days"),
        "late_lines",
        "earliest_sale_date",
    )


def duplicate_lines(extract: DataFrame, name: str) -> DataFrame:
    per_line = extract.groupBy("source_file", "source_row").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("landed_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_lines"),
        ((F.min("n") == F.max("n")) & (F.min("n") >= 2)).alias("whole_file"),
        F.max("n").alias("max_n"),
    )
    return per_file.where("max_n > 1").select(
        F.lit(name).alias("extract"), "source_file", "lines", "landed_rows", "repeated_lines", "whole_file"
    )


def duplicate_extract_lines(sales_extract: DataFrame, stock_extract: DataFrame) -> DataFrame:
    """Files where some line landed more than once, and whether the whole file did."""
    return duplicate_lines(sales_extract, "sales").unionByName(duplicate_lines(stock_extract, "stock"))


def store_name_history(sales_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """Every name each store id carries in kept sales lines, with dates and counts."""
    kept = C.kept_sales_lines(sales_extract, upload_requests)
    names = kept.groupBy("id_store", "store_name").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("lines"),
    )
    # One row per (store, name): the window sees the names of one store only.
    per_store = Window.partitionBy("id_store")
    return names.withColumn("names_for_store", F.count(F.lit(1)).over(per_store))


def conflicting_resends(sales_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """Daily keys sent in several files, whether they disagree and which file a load keeps."""
    batch = C.prepare_sales_batch(sales_extract, upload_requests)
    order = last_request_of_file(upload_requests, "sales")
    ranked = batch.join(order, "source_file", "left")
    keyed = ranked.groupBy("sale_date", "id_store", "brand").agg(
        F.count(F.lit(1)).alias("files"),  # a batch has one row for each file and key
        F.size(F.collect_set(F.struct("day_qty", "day_revenue"))).cast("bigint").alias("distinct_values"),
        F.max_by(F.struct("source_file", "day_qty", "day_revenue"), F.struct("file_order", "source_file")).alias("w"),
    )
    return keyed.where("files >= 2").select(
        "sale_date", "id_store", "brand", "files", "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"),
        F.col("w.source_file").alias("winning_file"),
        F.col("w.day_qty").alias("winning_qty"),
        F.col("w.day_revenue").alias("winning_revenue"),
    )


def store_identity_groups(dim_store: DataFrame, sales_extract: DataFrame, stock_extract: DataFrame) -> DataFrame:
    """Store ids linked by a shared name anywhere, grouped by connected components."""
    named = (
        dim_store.select(F.col("id_store").cast("bigint").alias("id_store"), "store_name")
        .unionByName(sales_extract.select(parse_store_id("id_store").cast("bigint").alias("id_store"), "store_name"))
        .unionByName(stock_extract.select(parse_store_id("id_store").cast("bigint").alias("id_store"), "store_name"))
        .where(F.col("id_store").isNotNull())
        .select("id_store", normalized_name_key("store_name").alias("key"))
        .distinct()
    )
    groups = connected_components(named, "id_store", "key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("id_store", "group_id", "group_size")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def clean_sales_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_sales_lines(Tables(spark, tables_dir).sales_extract).select(*C.CLEAN_SALES_COLUMNS)


def clean_stock_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_stock_lines(Tables(spark, tables_dir).stock_extract)


def normalize_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_brand_profile(Tables(spark, tables_dir).sales_extract)


def extract_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_brand_profile(Tables(spark, tables_dir).stock_extract)


def strip_category_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_labels(Tables(spark, tables_dir).stock_extract)


def bucket_stock_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_status_buckets(Tables(spark, tables_dir).stock_extract)


def snapshot_date_from_file_job(spark: SparkSession, tables_dir: str, fallback=FALLBACK_SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return snapshot_dates(t.upload_requests, t.stock_extract, fallback)


def require_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_columns(Tables(spark, tables_dir).upload_requests)


def prepare_sales_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.prepare_sales_batch(t.sales_extract, t.upload_requests).select(*C.SALES_BATCH_COLUMNS)


def prepare_stock_batch_job(spark: SparkSession, tables_dir: str, fallback=FALLBACK_SNAPSHOT_DATE):
    t = Tables(spark, tables_dir)
    return C.prepare_stock_batch(t.stock_extract, t.upload_requests, fallback)


def latest_store_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_store_name(t.sales_extract, t.upload_requests)


def resolve_surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    batch = C.prepare_sales_batch(t.sales_extract, t.upload_requests)
    return resolve_surrogate_keys(batch, t.dim_store, t.dim_brand)


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_distinct_products(t.sales_extract, t.upload_requests)


def late_sales_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sales_lines(Tables(spark, tables_dir).sales_extract)


def duplicate_extract_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return duplicate_extract_lines(t.sales_extract, t.stock_extract)


def store_name_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return store_name_history(t.sales_extract, t.upload_requests)


def conflicting_resends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return conflicting_resends(t.sales_extract, t.upload_requests)


def quarantine_sales_rejects(
    sales_extract: DataFrame, upload_requests: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Write every dropped sales line with its reason to a quarantine table, per reason.

    Returns the quarantine table as written.
    """
    rejects = C.sales_row_rejects(sales_extract, upload_requests)
    spark = sales_extract.sparkSession
    rejects.write.mode("overwrite").partitionBy("reason").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).select("source_file", "source_row", "reason", "raw_date", "raw_store")


def sales_row_rejects_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    target = quarantine_dir or work_folder(spark, "quarantine") + "/sales_rejects"
    return quarantine_sales_rejects(t.sales_extract, t.upload_requests, target)


def store_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return store_identity_groups(t.dim_store, t.sales_extract, t.stock_extract)
