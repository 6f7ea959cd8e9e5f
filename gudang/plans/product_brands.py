"""One brand for each product code, settled from sales and stock files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.text import blank_to_null, trim_ws
from gudang.operators.cleaning import distinct_lines, kept_sales_lines, typed_stock_lines
from gudang.operators.requests import drop_invalid_files
from gudang.sources.tables import Tables

UNKNOWN = "UNKNOWN"


def product_brand_master(sales_extract: DataFrame, stock_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """The brand of every product code, and its stock that reports count under another one.

    Sales files name a product's brand; stock files only have product names,
    from which the brand is guessed.  So the brand that most sales lines carry
    counts, and stock lines decide only where no sales line knows it.

    Lines are counted per code and brand before codes are compared, so a
    product with most of the lines leaves few rows.
    """
    code = blank_to_null(trim_ws("product_code")).alias("product_code")
    none = F.lit(0)
    sales = kept_sales_lines(sales_extract, upload_requests).select(code, "brand", F.lit(1).alias("sold"), none.alias("held"), none.alias("units"))
    stock = drop_invalid_files(distinct_lines(typed_stock_lines(stock_extract, extra=("product_code",)).where("kept")), upload_requests, "stock")
    lines = sales.unionByName(stock.select(code, "brand", none.alias("sold"), F.lit(1).alias("held"), F.col("qty").alias("units")))
    counted = lines.where("product_code is not null").groupBy("product_code", "brand").agg(*[F.sum(c).alias(c) for c in ("sold", "held", "units")])

    of_code = Window.partitionBy("product_code")
    known = F.upper("brand") != UNKNOWN
    most = lambda n: F.min(F.when(known & (F.col(n) > 0), F.struct(-F.col(n), "brand"))).over(of_code)["brand"]
    settled = counted.withColumn("settled", F.coalesce(most("sold"), most("held"), F.lit(UNKNOWN)))
    misread = lambda n: F.sum(F.when(F.col("brand") != F.col("settled"), F.col(n)).otherwise(0))
    return settled.groupBy("product_code", F.col("settled").alias("brand")).agg(
        F.sum("sold").alias("sales_lines"), F.sum("held").alias("stock_lines"), misread("held").alias("misread_lines"), misread("units").alias("misread_units")
    )


def product_brand_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_brand_master(t.sales_extract, t.stock_extract, t.upload_requests)
