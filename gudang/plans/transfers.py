"""Which store should send stock to which other store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.parse import date_lit
from gudang.operators.merges import with_natural_keys
from gudang.plans.periods import REPORT_DATE, SNAPSHOT_DATE, Windows, as_date
from gudang.sources.tables import Tables


def stock_targets(fact_sales: DataFrame, fact_stock: DataFrame, dim_store: DataFrame, dim_brand: DataFrame, d, k) -> DataFrame:
    """New units per store and brand on ``k``, and the ``target`` at which all stores have the same days of cover.

    A brand's stock is shared by its month-to-date sales.  Shares are rounded
    down, and the units left over go to the largest fractions.  Brands that
    didn't sell have no target and no rows.
    """
    pair = ["brand", "id_store"]
    sold = fact_sales.where(Windows(as_date(d)).in_mtd(F.col("sale_date"))).select("store_id", "brand_id", F.col("day_qty").alias("demand"), F.lit(0).alias("stock"))
    held = fact_stock.where(F.col("stock_date") == date_lit(as_date(k))).select("store_id", "brand_id", F.lit(0).alias("demand"), F.col("new_stock").alias("stock"))
    at_least_0 = lambda c: F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0)).cast("bigint").alias(c)
    # Summed per surrogate ids first, so that only one row of each store and brand meets the dimensions.
    facts = sold.unionByName(held).groupBy("store_id", "brand_id").agg(F.sum("demand").alias("demand"), F.sum("stock").alias("stock"))
    stores = with_natural_keys(facts, dim_store, dim_brand).groupBy(*pair).agg(at_least_0("demand"), at_least_0("stock"))

    brand = Window.partitionBy("brand")
    wide = "decimal(18,0)"  # The product of two such numbers is exact.
    shared = (
        stores.withColumns({"all_demand": F.sum("demand").over(brand), "all_stock": F.sum("stock").over(brand)})
        .where("all_demand > 0")
        .withColumn("share", F.col("all_stock").cast(wide) * F.col("demand").cast(wide))
        .withColumns({"whole": F.expr("share div all_demand"), "cut": F.expr("share % all_demand")})
    )
    left = F.col("all_stock") - F.sum("whole").over(brand)
    place = F.row_number().over(brand.orderBy(F.desc("cut"), "id_store"))
    return shared.withColumns({"left": left, "place": place}).select(*pair, "stock", "demand", (F.col("whole") + (F.col("place") <= F.col("left")).cast("bigint")).alias("target"))


def stock_transfer_plan(fact_sales: DataFrame, fact_stock: DataFrame, dim_store: DataFrame, dim_brand: DataFrame, d, k) -> DataFrame:
    """The units of a brand that each store above its target sends to each store below its own.

    Senders fill receivers one after the other, both in order of ``id_store``.
    The units sent and those received are laid along one line per brand: where
    a store's units end is a mark, and the units between two neighbouring
    marks go from one sender to one receiver.  Stores are never paired to
    find that out.
    """
    over = F.col("stock") - F.col("target")
    moves = stock_targets(fact_sales, fact_stock, dim_store, dim_brand, d, k).select("brand", "id_store", over.alias("over")).where("over != 0")
    so_far = Window.partitionBy("brand", F.col("over") > 0).orderBy("id_store")
    marks = moves.withColumn("mark", F.sum(F.abs("over")).over(so_far)).groupBy("brand", "mark").agg(
        F.max(F.when(F.col("over") > 0, F.col("id_store"))).alias("sender"), F.max(F.when(F.col("over") < 0, F.col("id_store"))).alias("receiver")
    )
    line = Window.partitionBy("brand").orderBy("mark")
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return marks.select(
        "brand", F.first("sender", ignorenulls=True).over(onwards).alias("from_store"), F.first("receiver", ignorenulls=True).over(onwards).alias("to_store"),
        (F.col("mark") - F.lag("mark", 1, 0).over(line)).cast("bigint").alias("units"),
    )


def stock_transfer_plan_job(spark: SparkSession, tables_dir: str, d=REPORT_DATE, k=SNAPSHOT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stock_transfer_plan(t.fact_sales, t.fact_stock, t.dim_store, t.dim_brand, d, k)
