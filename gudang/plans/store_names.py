"""Store sales under the names that stores had at the time, and with stores that are one shop merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.measures import REVENUE_SUM
from gudang.functions.text import UNKNOWN_STORE
from gudang.operators.cleaning import prepare_sales_batch
from gudang.operators.merges import with_natural_keys
from gudang.operators.requests import last_request_of_file
from gudang.plans.extracts import store_identity_groups
from gudang.plans.loading import facts_with_natural_keys, load_folder
from gudang.plans.periods import REPORT_DATE, Windows, as_date
from gudang.plans.shop_report import SHOP_COLUMNS, shop_report
from gudang.session import store, work_folder
from gudang.sources.tables import Tables


def _known(name: str) -> F.Column:
    """The name, or null where it only says that the store has none."""
    return F.when(F.upper(name) != UNKNOWN_STORE, F.col(name))


def names_by_day(sales_extract: DataFrame, upload_requests: DataFrame) -> DataFrame:
    """The ``store_name`` that sales files give a store on each ``sale_date``.

    If they give several, the file requested last decides, and within it the
    line group of the last brand.
    """
    batch = prepare_sales_batch(sales_extract, upload_requests).withColumn("store_name", _known("store_name")).where("store_name is not null")
    order = F.struct("file_order", "source_file", "brand")
    return (
        batch.join(last_request_of_file(upload_requests, "sales"), "source_file", "left")
        .groupBy("sale_date", F.col("id_store").cast("bigint").alias("id_store"))
        .agg(F.max_by("store_name", order).alias("store_name"))
    )


def sales_as_named(sales: DataFrame, names: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Daily sales of every store under the name it had on that day.

    ``sales`` has natural keys, ``names`` comes from ``names_by_day`` and
    ``dim_store`` holds the names from before those files.  A name holds from
    its day on until another one comes.  Before a store's first name its name
    in ``dim_store`` holds, failing that the first name, failing that
    ``UNKNOWN STORE``.
    """
    key = ["id_store", "sale_date"]
    days = sales.groupBy(*key).agg(F.sum("day_qty").alias("day_qty"), F.sum("day_revenue").cast(REVENUE_SUM).alias("day_revenue"))
    # A store has one row a day here, so its timeline is bounded by the calendar.
    timeline = Window.partitionBy("id_store").orderBy("sale_date")
    so_far = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = timeline.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = days.withColumn("sold", F.lit(True)).join(names, key, "full_outer").select(
        *key, "day_qty", "day_revenue", "sold",
        F.last("store_name", ignorenulls=True).over(so_far).alias("current"),
        F.first("store_name", ignorenulls=True).over(whole).alias("first"),
    )
    before = dim_store.select("id_store", _known("store_name").alias("before"))
    return named.where("sold").join(before, "id_store", "left").select(
        "sale_date", "id_store", F.coalesce("current", "before", "first", F.lit(UNKNOWN_STORE)).alias("store_name"), "day_qty", "day_revenue"
    )


def store_group_matrix(fact_sales: DataFrame, dim_store: DataFrame, dim_brand: DataFrame, groups: DataFrame, d) -> DataFrame:
    """The store by brand revenue matrix with each group of store ids as one store.

    ``groups`` has the ``group_id`` of every ``id_store``.  ``store_count``
    counts the group's ids that sold this month; ``store_name`` is the name of
    the smallest of them.
    """
    month = fact_sales.where(Windows(as_date(d)).in_mtd(F.col("sale_date")))
    group_of = dim_store.select("id", "id_store", "store_name").join(groups.select("id_store", "group_id"), "id_store")
    merged = month.join(group_of.select(F.col("id").alias("store_id"), "group_id"), "store_id").withColumn("store_id", F.col("group_id"))
    # Without names, stores that sold as much as each other rank by their group.
    nameless = groups.select(F.col("group_id").alias("id"), F.col("group_id").alias("id_store"), F.lit(None).cast("string").alias("store_name")).distinct()
    matrix = shop_report(merged, nameless, dim_brand, d).drop("store_name").withColumnRenamed("id_store", "group_id")

    selling = with_natural_keys(month, dim_store, dim_brand).select("id_store").distinct()
    members = group_of.join(selling, "id_store").groupBy("group_id").agg(F.min_by("store_name", "id_store").alias("store_name"), F.count("*").alias("store_count"))
    order = ["group_id" if c == "id_store" else c for c in SHOP_COLUMNS]
    return matrix.join(members, "group_id", "left").select(*order[:3], "store_count", *order[3:])


def store_sales_as_named_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    wh, _ = load_folder(spark, tables_dir, ("sales",))
    return sales_as_named(facts_with_natural_keys(wh, "fact_sales"), names_by_day(t.sales_extract, t.upload_requests), t.dim_store)


def store_group_matrix_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    groups = store(store_identity_groups(t.dim_store, t.sales_extract, t.stock_extract), f"{work_folder(spark, 'store-groups')}/groups")
    return store_group_matrix(t.fact_sales, t.dim_store, t.dim_brand, groups, report_date)
