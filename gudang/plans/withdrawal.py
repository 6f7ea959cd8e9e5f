"""Taking back one user's sales uploads from a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.operators.cleaning import prepare_sales_batch
from gudang.operators.merges import SALES_KEY, SALES_MEASURES, request_batches, with_natural_keys
from gudang.operators.requests import ordered_requests
from gudang.plans.loading import Warehouse, load_folder
from gudang.session import store, work_folder
from gudang.sources.tables import SCHEMAS, Tables, read_table

# Whose uploads the job takes back.
USER = "finance.desk"


def withdrawn_facts(first_facts: DataFrame, sales_extract: DataFrame, upload_requests: DataFrame, user: str) -> DataFrame:
    """What every fact that ``user`` uploaded is now, and what it would be without those uploads.

    Of the requests that hold a fact the last one gave its value.  Without
    the user's, that is the last one of the others; failing that the value in
    ``first_facts``, the facts with natural keys from before any load; failing
    that the fact goes.  A file that someone else sent too still counts
    through their request.  ``day_uploaded_by`` and ``day_uploaded_at`` belong
    to the value that comes back.
    """
    requests = ordered_requests(upload_requests).where("upload_type = 'sales'")
    batches = request_batches(prepare_sales_batch(sales_extract, None), requests, "sales")
    theirs = F.coalesce(F.col("uploaded_by") == user, F.lit(False))
    value = F.struct(*SALES_MEASURES, "uploaded_by")
    keys = batches.groupBy(*SALES_KEY).agg(
        F.max_by(value, "seq").alias("loaded"), F.max_by(value, F.when(~theirs, F.col("seq"))).alias("other"), F.bool_or(theirs).alias("theirs")
    )
    first = first_facts.select(*SALES_KEY, F.struct(*SALES_MEASURES, "uploaded_by").alias("first"), F.col("uploaded_at").alias("first_at"))
    facts = keys.where("theirs").join(first, list(SALES_KEY), "left").withColumn("after", F.coalesce("other", "first"))
    same = F.lit(True)
    for measure in SALES_MEASURES:
        same = same & (F.col(f"after.{measure}") == F.col(f"loaded.{measure}"))
    action = F.when(F.col("after").isNull(), "removed").when(same, "unchanged").otherwise("restored")
    return facts.select(
        *SALES_KEY, action.alias("action"),
        F.col("loaded.day_qty").alias("loaded_qty"), F.col("loaded.day_revenue").alias("loaded_revenue"),
        F.col("after.day_qty").alias("day_qty"), F.col("after.day_revenue").alias("day_revenue"),
        F.col("after.uploaded_by").alias("day_uploaded_by"), F.when(F.col("other").isNull(), F.col("first_at")).alias("day_uploaded_at"),
    )


def withdraw_uploads(wh: Warehouse, upload_requests: DataFrame, sales_extract: DataFrame, user: str) -> DataFrame:
    """Bring the sales facts to what they would be had ``user`` never sent a sales file.

    Only days on which a value changes are rewritten; ids and all other facts
    stay as they are, and so do stores and brands.  Returns a row for each
    fact that the user uploaded.  Running it again ends in the same facts.
    """
    spark = wh.spark
    folder = work_folder(spark, "withdrawal")
    first = read_table(spark, wh.base, "fact_sales") if wh.base else spark.createDataFrame([], SCHEMAS["fact_sales"])
    stores, brands = wh.read("dim_store"), wh.read("dim_brand")
    changes = store(withdrawn_facts(with_natural_keys(first, stores, brands), sales_extract, upload_requests, user), f"{folder}/changes")

    # One value for each day: bounded by the calendar.
    days = [r[0] for r in changes.where("action != 'unchanged'").select("sale_date").distinct().collect()]
    if days:
        new = (
            changes.where("action != 'unchanged'")
            .join(stores.select(F.col("id").alias("store_id"), "id_store"), "id_store")
            .join(brands.select(F.col("id").alias("brand_id"), "brand"), "brand")
            .select("sale_date", "store_id", "brand_id", "action", *[F.col(m).alias(f"new_{m}") for m in SALES_MEASURES], "day_uploaded_by", "day_uploaded_at")
        )
        facts = wh.read("fact_sales").where(F.col("sale_date").isin(days)).join(new, ["sale_date", "store_id", "brand_id"], "left")
        changed = F.col("action").isNotNull()
        values = {m: F.when(changed, F.col(f"new_{m}")).otherwise(F.col(m)) for m in SALES_MEASURES}
        values["uploaded_by"] = F.when(changed, F.col("day_uploaded_by")).otherwise(F.col("uploaded_by"))
        values["uploaded_at"] = F.when(changed, F.coalesce("day_uploaded_at", "uploaded_at")).otherwise(F.col("uploaded_at"))
        kept = facts.where("action is null or action != 'removed'").withColumns(values).select(*SCHEMAS["fact_sales"].names)
        # A day that loses all its facts still has to replace what was stored for it.
        empty = spark.createDataFrame([(d,) for d in days], "sale_date date").join(kept.select("sale_date").distinct(), "sale_date", "left_anti")
        blank = empty.select(*[F.col(f.name) if f.name == "sale_date" else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["fact_sales"]])
        staged = store(kept.unionByName(blank), f"{folder}/facts")
        staged.hint("rebalance", "sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(wh.path("fact_sales"))
    return changes.drop("day_uploaded_by", "day_uploaded_at")


def withdraw_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's sales files into a new warehouse, then take back those of one user."""
    t = Tables(spark, tables_dir)
    wh, _ = load_folder(spark, tables_dir, ("sales",))
    return withdraw_uploads(wh, t.upload_requests, t.sales_extract, USER)
