"""The upload queue: header checks, processing order and snapshot dates per file.

The queue holds one row per submitted file (a few thousand a year), so the
windows here rank queue rows, never extract lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gudang.functions.parse import date_in_file_name, date_lit

# Required headers of a sales extract file, in the order errors list them.
SALES_HEADERS = (
    "DATE", "IDStore", "Store Name", "MainCategory", "SubCategory", "Product code",
    "Product name", "Brand name", "InventoryStatus", "TypeofOutput", "Quantity_1", "REVENUE",
)
# Required headers of a stock snapshot file, in the order errors list them.
STOCK_HEADERS = (
    "ID Store", "Store Name", "Main Category", "Sub Category", "ID Model", "Product code",
    "Product name", "Inventory Status", "Quantity_1", "QUANTITYEX",
)

# Extract column holding each header's values.
SALES_COLUMNS = dict(zip(SALES_HEADERS, (
    "date_text", "id_store", "store_name", "main_category", "sub_category", "product_code",
    "product_name", "brand_name", "inventory_status", "type_of_output", "quantity", "revenue",
)))
STOCK_COLUMNS = dict(zip(STOCK_HEADERS, (
    "id_store", "store_name", "main_category", "sub_category", "id_model", "product_code",
    "product_name", "inventory_status", "quantity", "quantity_ex",
)))

REQUIRED = {"sales": SALES_HEADERS, "stock": STOCK_HEADERS}


def _missing_of(header: Column, required) -> Column:
    names = F.array(*[F.lit(h) for h in required])
    return F.filter(names, lambda h: ~F.coalesce(F.array_contains(header, h), F.lit(False)))


def missing_columns(upload_type: Column, header: Column) -> Column:
    """Required headers absent from ``header`` (exact, case-sensitive), in required order."""
    return (
        F.when(upload_type == "sales", _missing_of(header, SALES_HEADERS))
        .when(upload_type == "stock", _missing_of(header, STOCK_HEADERS))
    )


def require_columns(upload_requests: DataFrame) -> DataFrame:
    """One row per request with the missing required headers and an ok flag."""
    return upload_requests.select(
        "request_id", "file_name", "upload_type",
        missing_columns(F.col("upload_type"), F.col("header")).alias("missing"),
    ).withColumn("ok", F.size("missing") == 0)


def ordered_requests(upload_requests: DataFrame) -> DataFrame:
    """Requests with ``seq``: processing order by requested_at, then request_id.

    One global window over the queue, which holds one row per submitted file.
    A request whose ``file_error`` (an optional column) says why its file
    can't be read isn't ``ok``.
    """
    error = F.col("file_error") if "file_error" in upload_requests.columns else F.lit(None)
    order = Window.orderBy(F.col("requested_at").asc(), F.col("request_id").asc())
    return require_columns(upload_requests).join(
        upload_requests.select(
            "request_id", "uploaded_by", "requested_at", "stock_date", "header", error.cast("string").alias("file_error")
        ),
        "request_id",
    ).withColumns({"seq": F.row_number().over(order), "ok": F.col("ok") & F.col("file_error").isNull()})


def file_validity(upload_requests: DataFrame, upload_type: str) -> DataFrame:
    """Per file of one upload type: whether every request of it carries all required headers."""
    checked = require_columns(upload_requests.where(F.col("upload_type") == upload_type))
    return checked.groupBy(F.col("file_name").alias("source_file")).agg(F.bool_and("ok").alias("valid"))


def drop_invalid_files(lines: DataFrame, upload_requests: DataFrame, upload_type: str) -> DataFrame:
    """Remove lines of files whose header lacks a required column."""
    invalid = file_validity(upload_requests, upload_type).where(~F.col("valid")).select("source_file")
    return lines.join(invalid, "source_file", "left_anti")


def last_request_of_file(upload_requests: DataFrame, upload_type: str) -> DataFrame:
    """Per file: its last valid request, which decides what a load keeps."""
    checked = require_columns(upload_requests.where(F.col("upload_type") == upload_type)).where("ok")
    req = checked.join(upload_requests.select("request_id", "requested_at", "uploaded_by"), "request_id")
    order = F.struct("requested_at", "request_id")
    return req.groupBy(F.col("file_name").alias("source_file")).agg(
        F.max(order).alias("file_order"),
        F.max_by("uploaded_by", order).alias("uploaded_by"),
    )


def snapshot_dates(
    upload_requests: DataFrame, stock_extract: DataFrame, fallback: dt.date
) -> DataFrame:
    """Snapshot date per stock file: explicit date, else the date in its name, else fallback.

    The explicit date is that of the file's earliest request (requested_at,
    then request_id), when set.
    """
    stock_req = upload_requests.where(F.col("upload_type") == "stock")
    explicit = stock_req.groupBy("file_name").agg(
        F.min_by("stock_date", F.struct("requested_at", "request_id")).alias("explicit")
    )
    names = stock_req.select("file_name").unionByName(
        stock_extract.select(F.col("source_file").alias("file_name"))
    ).distinct()
    files = names.join(explicit, "file_name", "left").withColumn("name_date", date_in_file_name("file_name"))
    return files.select(
        "file_name",
        "name_date",
        F.coalesce("explicit", "name_date", date_lit(fallback)).alias("snapshot_date"),
        F.when(F.col("explicit").isNotNull(), "explicit")
        .when(F.col("name_date").isNotNull(), "file_name")
        .otherwise("fallback").alias("source"),
    )
