"""Store-by-brand revenue matrix for day D and month to date.

The matrix is built in long form: one conditional aggregate over the month's
``fact_sales`` rows per (store id, brand id), named through the dimensions
after aggregation, then totals by grouping sets over that small result.
The dense grid (every selling store with every selling brand) expands each
store row by the brand positions and joins the brands on position; the wide
pivot is a last, optional step with an explicit, ordered brand list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.measures import REVENUE_SUM, round_half_up, sum_when, zero_if_null
from gudang.plans.periods import REPORT_DATE, Windows, as_date
from gudang.sources.tables import Tables


def store_brand_sums(fact_sales: DataFrame, d: dt.date) -> DataFrame:
    """Day and month-to-date sums per (store_id, brand_id) with a row month to date."""
    w = Windows(d)
    sd = F.col("sale_date")
    return (
        fact_sales.where(w.in_mtd(sd))
        .groupBy("store_id", "brand_id")
        .agg(
            sum_when(w.in_day(sd), "day_qty", "bigint").alias("day_qty"),
            sum_when(w.in_day(sd), "day_revenue", REVENUE_SUM).alias("day_revenue"),
            zero_if_null(F.sum("day_qty"), "bigint").alias("mtd_qty"),
            zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("mtd_revenue"),
        )
    )


def _named(sums: DataFrame, dim_store: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Swap surrogate ids for the current store id, store name and brand name.

    Joins run after aggregation, so each side holds at most stores x brands rows.
    """
    stores = dim_store.select(F.col("id").alias("store_id"), "id_store", "store_name")
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    return sums.join(stores, "store_id").join(brands, "brand_id")


def store_brand_sales(fact_sales, dim_store, dim_brand, d) -> DataFrame:
    named = _named(store_brand_sums(fact_sales, as_date(d)), dim_store, dim_brand)
    return named.select("id_store", "store_name", "brand", "day_qty", "day_revenue", "mtd_qty", "mtd_revenue")


def store_totals(fact_sales, dim_store, d) -> DataFrame:
    """Day and month-to-date revenue per store over all brands."""
    w = Windows(as_date(d))
    sd = F.col("sale_date")
    by_store = (
        fact_sales.where(w.in_mtd(sd))
        .groupBy("store_id")
        .agg(
            sum_when(w.in_day(sd), "day_revenue", REVENUE_SUM).alias("day_revenue"),
            zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("mtd_revenue"),
        )
    )
    stores = dim_store.select(F.col("id").alias("store_id"), "id_store", "store_name")
    return by_store.join(stores, "store_id").select("id_store", "store_name", "day_revenue", "mtd_revenue")


def rank_stores_of(totals: DataFrame) -> DataFrame:
    """Position by month-to-date revenue descending, then store name, then store id."""
    order = Window.orderBy(F.col("mtd_revenue").desc(), F.col("store_name").asc(), F.col("id_store").asc())
    return totals.withColumn("position", F.row_number().over(order))


def brand_order_of(named: DataFrame) -> DataFrame:
    """Brand columns by total month-to-date revenue descending, then brand."""
    totals = named.groupBy("brand").agg(
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("total_day_revenue"),
        zero_if_null(F.sum("mtd_revenue"), REVENUE_SUM).alias("total_mtd_revenue"),
    )
    order = Window.orderBy(F.col("total_mtd_revenue").desc(), F.col("brand").asc())
    return totals.withColumn("column_position", F.row_number().over(order))


def pivot_brand_order(fact_sales, dim_brand, d) -> DataFrame:
    w = Windows(as_date(d))
    by_brand = fact_sales.where(w.in_mtd(F.col("sale_date"))).groupBy("brand_id").agg(
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("mtd_revenue"),
        F.lit(0).cast(REVENUE_SUM).alias("day_revenue"),
    )
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    order = brand_order_of(by_brand.join(brands, "brand_id"))
    return order.select(
        "brand",
        "total_mtd_revenue",
        "column_position",
        F.concat("brand", F.lit(" DAY Rev")).alias("day_label"),
        F.concat("brand", F.lit(" MTD Rev")).alias("mtd_label"),
    )


def rank_stores(fact_sales, dim_store, d) -> DataFrame:
    totals = store_totals(fact_sales, dim_store, d)
    return rank_stores_of(totals).select("id_store", "store_name", "mtd_revenue", "position")


def shop_universe(fact_sales, dim_store, dim_brand, d) -> DataFrame:
    """Stores and brands with a sales row month to date; stock plays no part."""
    named = _named(store_brand_sums(fact_sales, as_date(d)), dim_store, dim_brand)
    stores = named.select(F.lit("store").alias("kind"), "id_store", F.lit(None).cast("string").alias("brand"))
    brands = named.select(F.lit("brand").alias("kind"), F.lit(None).cast("bigint").alias("id_store"), "brand")
    return stores.distinct().unionByName(brands.distinct())


def shop_grand_total(fact_sales, dim_brand, d) -> DataFrame:
    """Per-brand revenue over all stores plus one row (brand null) for all brands."""
    w = Windows(as_date(d))
    sd = F.col("sale_date")
    by_brand = fact_sales.where(w.in_mtd(sd)).groupBy("brand_id").agg(
        sum_when(w.in_day(sd), "day_revenue", REVENUE_SUM).alias("day_revenue"),
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("mtd_revenue"),
    )
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    named = by_brand.join(brands, "brand_id")
    out = named.rollup("brand").agg(
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("day_revenue"),
        zero_if_null(F.sum("mtd_revenue"), REVENUE_SUM).alias("mtd_revenue"),
    )
    return out


SHOP_COLUMNS = (
    "row_kind", "id_store", "store_name", "brand", "store_position", "brand_position",
    "day_revenue", "mtd_revenue",
)


def shop_report(fact_sales, dim_store, dim_brand, d) -> DataFrame:
    """Long-form matrix: dense cells, store totals, brand totals and the grand total."""
    d = as_date(d)
    sums = store_brand_sums(fact_sales, d)
    stores_dim = dim_store.select(F.col("id").alias("store_id"), "id_store", "store_name")
    brands_dim = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    named = sums.join(stores_dim, "store_id").join(brands_dim, "brand_id")

    totals = named.groupingSets(
        [["store_id"], ["brand_id"], []], "store_id", "brand_id"
    ).agg(
        F.grouping_id().alias("gid"),
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("day_revenue"),
        zero_if_null(F.sum("mtd_revenue"), REVENUE_SUM).alias("mtd_revenue"),
    )
    # grouping_id bits: store_id is the high bit, brand_id the low bit.
    store_tot = totals.where("gid = 1").join(stores_dim, "store_id")
    brand_tot = totals.where("gid = 2").join(brands_dim, "brand_id")
    grand = totals.where("gid = 3")

    store_pos = rank_stores_of(store_tot).select(
        "store_id", "id_store", "store_name", F.col("position").alias("store_position"),
        "day_revenue", "mtd_revenue",
    )
    brand_order = Window.orderBy(F.col("mtd_revenue").desc(), F.col("brand").asc())
    brand_pos = brand_tot.withColumn("brand_position", F.row_number().over(brand_order)).select(
        "brand_id", "brand", "brand_position", "day_revenue", "mtd_revenue"
    )

    # Dense grid: every selling store with every selling brand.  Each store row
    # is expanded by the brand positions 1..n and joined to the brands on that
    # position, so only the number of brands reaches the driver.
    n_brands = brand_pos.count()
    grid = store_pos.select(
        "store_id", "id_store", "store_name", "store_position",
        F.explode(F.sequence(F.lit(1), F.lit(max(n_brands, 1)))).alias("brand_position"),
    ).where(F.lit(n_brands > 0))
    cells = (
        grid.join(brand_pos.select("brand_id", "brand", "brand_position"), "brand_position")
        .join(sums.select("store_id", "brand_id", "day_revenue", "mtd_revenue"), ["store_id", "brand_id"], "left")
        .select(
            F.lit("cell").alias("row_kind"), "id_store", "store_name", "brand", "store_position",
            "brand_position",
            zero_if_null("day_revenue", REVENUE_SUM).alias("day_revenue"),
            zero_if_null("mtd_revenue", REVENUE_SUM).alias("mtd_revenue"),
        )
    )
    null_s, null_i, null_l = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("bigint")
    store_rows = store_pos.select(
        F.lit("store_total").alias("row_kind"), "id_store", "store_name", null_s.alias("brand"),
        "store_position", null_i.alias("brand_position"), "day_revenue", "mtd_revenue",
    )
    brand_rows = brand_pos.select(
        F.lit("brand_total").alias("row_kind"), null_l.alias("id_store"), null_s.alias("store_name"), "brand",
        null_i.alias("store_position"), "brand_position", "day_revenue", "mtd_revenue",
    )
    grand_rows = grand.select(
        F.lit("grand_total").alias("row_kind"), null_l.alias("id_store"), null_s.alias("store_name"),
        null_s.alias("brand"), null_i.alias("store_position"), null_i.alias("brand_position"),
        "day_revenue", "mtd_revenue",
    )
    return cells.unionByName(store_rows).unionByName(brand_rows).unionByName(grand_rows).select(*SHOP_COLUMNS)


def round_revenue(shop: DataFrame) -> DataFrame:
    """Published revenue: each figure rounded to whole rupiah after totals are computed."""
    return shop.select(
        "row_kind", "id_store", "brand", "store_position", "brand_position",
        round_half_up("day_revenue").alias("day_rev"),
        round_half_up("mtd_revenue").alias("mtd_rev"),
    )


def matrix_labels(brands: list[str], positions: list[int]) -> list[tuple[str, str]]:
    """Column labels ``<brand> DAY Rev`` / ``<brand> MTD Rev``.

    Labels that differ only in case (``UNKNOWN`` and ``Unknown``) would be
    ambiguous column names in Spark, so the later one gets its column
    position appended.
    """
    seen, out = set(), []
    for b, p in zip(brands, positions):
        name = b if b.lower() not in seen else f"{b} #{p}"
        seen.add(b.lower())
        out.append((f"{name} DAY Rev", f"{name} MTD Rev"))
    return out


def shop_matrix_wide(shop: DataFrame, rounded: bool = False) -> DataFrame:
    """One row per store (grand total last) with per-brand day and MTD revenue columns.

    Pivots on brand position with an explicit ordered list, so Spark does not
    run a discovery job and the column order is the brand order.
    """
    brand_rows = (
        shop.where(F.col("row_kind") == "brand_total").select("brand", "brand_position")
        .orderBy("brand_position").collect()
    )
    positions = [r.brand_position for r in brand_rows]
    labels = matrix_labels([r.brand for r in brand_rows], positions)
    value = round_half_up if rounded else (lambda c: F.col(c))

    body = shop.where(F.col("row_kind").isin("cell", "brand_total")).withColumn(
        "is_total", F.col("row_kind") == "brand_total"
    )
    wide = (
        body.groupBy("is_total", "store_position", "id_store", "store_name")
        .pivot("brand_position", positions)
        .agg(F.first(value("day_revenue")).alias("d"), F.first(value("mtd_revenue")).alias("m"))
    )
    totals = shop.where(F.col("row_kind").isin("store_total", "grand_total")).select(
        (F.col("row_kind") == "grand_total").alias("is_total"), "id_store",
        value("day_revenue").alias("TOTAL DAY Rev"), value("mtd_revenue").alias("TOTAL MTD Rev"),
    )
    on = (wide["is_total"] == totals["is_total"]) & wide["id_store"].eqNullSafe(totals["id_store"])
    joined = wide.join(totals, on, "left").drop(totals["is_total"], totals["id_store"]) if positions else totals.select(
        "is_total", F.lit(None).cast("int").alias("store_position"), "id_store",
        F.lit(None).cast("string").alias("store_name"), "TOTAL DAY Rev", "TOTAL MTD Rev",
    )
    cols = [
        "is_total", "store_position", "id_store",
        F.when(F.col("is_total"), F.lit("GRAND TOTAL")).otherwise(F.col("store_name")).alias("store_name"),
    ]
    for p, (dl, ml) in zip(positions, labels):
        cols += [F.col(f"{p}_d").alias(dl), F.col(f"{p}_m").alias(ml)]
    cols += ["TOTAL DAY Rev", "TOTAL MTD Rev"]
    return joined.select(*cols)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def store_brand_sales_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return store_brand_sales(t.fact_sales, t.dim_store, t.dim_brand, report_date)


def store_totals_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return store_totals(t.fact_sales, t.dim_store, report_date)


def shop_universe_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return shop_universe(t.fact_sales, t.dim_store, t.dim_brand, report_date)


def shop_grand_total_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return shop_grand_total(t.fact_sales, t.dim_brand, report_date)


def pivot_brand_order_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return pivot_brand_order(t.fact_sales, t.dim_brand, report_date)


def rank_stores_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return rank_stores(t.fact_sales, t.dim_store, report_date)


def shop_report_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    t = Tables(spark, tables_dir)
    return shop_report(t.fact_sales, t.dim_store, t.dim_brand, report_date)


def round_revenue_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    return round_revenue(shop_report_job(spark, tables_dir, report_date))


def shop_matrix_wide_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    return shop_matrix_wide(shop_report_job(spark, tables_dir, report_date))
