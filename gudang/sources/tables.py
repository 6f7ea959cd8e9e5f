"""Declared schemas and readers for the landing and warehouse tables.

Every stored table is read with its declared ``StructType`` so that a
missing or older file never changes the types a job sees.  A table that
does not exist yet reads as an empty DataFrame with the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_EXTRACT = _schema(
    ("source_file", S), ("source_row", L), ("date_text", S), ("id_store", S),
    ("store_name", S), ("main_category", S), ("sub_category", S), ("product_code", S),
    ("product_name", S), ("brand_name", S), ("inventory_status", S),
    ("type_of_output", S), ("quantity", S), ("revenue", S),
)

STOCK_EXTRACT = _schema(
    ("source_file", S), ("source_row", L), ("id_store", S), ("store_name", S),
    ("main_category", S), ("sub_category", S), ("id_model", S), ("product_code", S),
    ("product_name", S), ("inventory_status", S), ("quantity", S), ("quantity_ex", S),
)

UPLOAD_REQUESTS = _schema(
    ("request_id", L), ("file_name", S), ("upload_type", S), ("uploaded_by", S),
    ("requested_at", TS), ("stock_date", D), ("header", T.ArrayType(S)),
)

DIM_BRAND = _schema(("id", L), ("brand", S))

DIM_STORE = _schema(("id", L), ("id_store", L), ("store_name", S))

FACT_SALES = _schema(
    ("id", L), ("sale_date", D), ("store_id", L), ("brand_id", L), ("day_qty", L),
    ("day_revenue", T.DecimalType(18, 2)), ("uploaded_at", TS), ("uploaded_by", S),
)

FACT_STOCK = _schema(
    ("id", L), ("stock_date", D), ("store_id", L), ("brand_id", L), ("new_stock", L),
    ("error_new_units", L), ("demo_units", L), ("stock_volume", L), ("uploaded_at", TS),
    ("uploaded_by", S),
)

UPLOAD_LOG = _schema(
    ("id", L), ("upload_type", S), ("file_name", S), ("upload_date", D), ("uploaded_by", S),
    ("rows_inserted", L), ("rows_updated", L), ("status", S), ("error_message", S),
    ("uploaded_at", TS),
)

SCHEMAS = {
    "sales_extract": SALES_EXTRACT,
    "stock_extract": STOCK_EXTRACT,
    "upload_requests": UPLOAD_REQUESTS,
    "dim_brand": DIM_BRAND,
    "dim_store": DIM_STORE,
    "fact_sales": FACT_SALES,
    "fact_stock": FACT_STOCK,
    "upload_log": UPLOAD_LOG,
}

WAREHOUSE_TABLES = ("dim_store", "dim_brand", "fact_sales", "fact_stock", "upload_log")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system its address names.

    Any other answer than yes or no, such as missing rights or a lost
    connection, raises: a table that can't be reached is not an empty table.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet``, else the ``<dir>/<name>`` folder."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(tables_dir, name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table by name with its declared schema; absent tables read empty."""
    path = table_path(spark, tables_dir, name)
    if not path_exists(spark, path):
        return empty_table(spark, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
