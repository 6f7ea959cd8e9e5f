"""Reconciling stock snapshots with what was sold between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.operators.merges import with_natural_keys
from gudang.sources.tables import Tables


def stock_reconciliation(fact_stock: DataFrame, fact_sales: DataFrame, dim_store: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """For each snapshot but a pair's first: the units that arrived (above 0) or went missing (below 0) since the one before.

    Snapshots and daily sales of a store and brand form one timeline.  A
    running total of sales along it gives the units sold up to each snapshot,
    and the difference of two neighbours is what was sold between them; no
    snapshot is compared with single sales.  Facts are summed per day first,
    so a timeline has at most two rows a day.  A day without stock rows is no
    snapshot.  Facts without a store or brand in the dimensions are left out.
    """
    pair = ["id_store", "brand"]
    stock = (
        with_natural_keys(fact_stock, dim_store, dim_brand).groupBy(*pair, F.col("stock_date").alias("day"))
        .agg(F.coalesce(F.sum("stock_volume"), F.lit(0)).alias("closing"))
        .withColumn("sold", F.lit(0).cast("bigint"))
    )
    sales = (
        with_natural_keys(fact_sales, dim_store, dim_brand).groupBy(*pair, F.col("sale_date").alias("day"))
        .agg(F.coalesce(F.sum("day_qty"), F.lit(0)).alias("sold"))
        .withColumn("closing", F.lit(None).cast("bigint"))
    )
    # A snapshot counts after the sales of its own day: equal days share the running total.
    timeline = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    snapshots = stock.unionByName(sales).withColumn("sold_so_far", F.sum("sold").over(timeline)).where("closing is not null")
    before = Window.partitionBy(*pair).orderBy("day")
    sold = F.col("sold_so_far") - F.lag("sold_so_far").over(before)
    return (
        snapshots.select(
            *pair, F.col("day").alias("stock_date"), F.lag("day").over(before).alias("prev_date"),
            F.lag("closing").over(before).alias("opening"), sold.alias("sold"), "closing",
        )
        .where("prev_date is not null")
        .withColumn("unexplained", F.col("closing") - F.col("opening") + F.col("sold"))
    )


def stock_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock_reconciliation(t.fact_stock, t.fact_sales, t.dim_store, t.dim_brand)
