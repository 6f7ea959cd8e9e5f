"""Finding sales lines whose revenue was misread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.operators.cleaning import kept_sales_lines
from gudang.operators.medians import exact_medians
from gudang.sources.tables import Tables

# How many times above or below a product's usual price a line has to be.
FACTOR = 100


def suspect_revenue_lines(sales_extract: DataFrame, upload_requests: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Lines whose price for one unit is ``factor`` times off the median of their product.

    Such as ``1,234,000``, which a load reads as 0, or ``1234.000`` where
    others cost 1234000.  ``typical_unit`` is the exact median over all lines
    of the product code that a load keeps; ``revenue_gap`` is what is missing
    from the reports (below 0: what is too much).  Lines without quantity or
    product code are left out, and products whose median is 0 or less.
    """
    lines = (
        kept_sales_lines(sales_extract.withColumn("raw_revenue", F.col("revenue")), upload_requests, extra=("raw_revenue",))
        .where("qty != 0 and product_code != ''")
        .select("source_file", "source_row", "product_code", "raw_revenue", "qty", "revenue", (F.col("revenue").cast("double") / F.col("qty")).alias("unit"))
    )
    typical = exact_medians(lines, ["product_code"], "unit").where("median > 0").withColumnRenamed("median", "typical_unit")
    off = (F.col("unit") < F.col("typical_unit") / factor) | (F.col("unit") > F.col("typical_unit") * factor)
    return lines.join(typical, "product_code").where(off).select(
        "source_file", "source_row", "product_code", "raw_revenue", "qty", "revenue", "typical_unit",
        (F.col("typical_unit") * F.col("qty") - F.col("revenue").cast("double")).alias("revenue_gap"),
    )


def suspect_revenue_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return suspect_revenue_lines(t.sales_extract, t.upload_requests)
