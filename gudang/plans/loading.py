"""Loading the upload queue into the warehouse, safely re-runnable.

Layout of a warehouse folder::

    dim_store/  dim_brand/                     whole tables, rewritten per load
    fact_sales/sale_date=.../                  one partition per day
    fact_stock/stock_date=.../                 one partition per snapshot day
    upload_log/load_run=.../                   one partition per load run (append only)
    _runs/run_id=.../state=staged|published/   request ids of each run
    _staging/<run_id>/...                      a run's computed tables
    _base                                      where the tables lie that the warehouse began with

A run takes the pending requests (not yet published), computes every
table it changes from the current warehouse, writes them under
``_staging/<run_id>`` and marks the run ``staged``.  Publishing then
overwrites the dimensions, overwrites only the touched fact partitions
(dynamic partition overwrite: untouched days are never rewritten), writes
the run's log partition and marks the run ``published``.  Every publish
step is an overwrite of data fixed by the staged copy, so after a stop the
next call publishes a staged run again and ends in the same tables as an
uninterrupted run.  Dimensions, facts and log are separate files, so a
reader may see a run half published; the run id ties them together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.operators import cleaning as C
from gudang.operators import merges as MG
from gudang.operators.requests import ordered_requests, snapshot_dates
from gudang.plans.periods import FALLBACK_SNAPSHOT_DATE
from gudang.session import work_folder
from gudang.sources.tables import SCHEMAS, Tables, empty_table, path_exists, read_table, table_path

PARTITION_OF = {"fact_sales": "sale_date", "fact_stock": "stock_date", "upload_log": "load_run"}


class Warehouse:
    """A warehouse folder: typed reads of its tables and the load-run records."""

    schemas = SCHEMAS
    sales_key = MG.SALES_KEY

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        base = self.path("_base")
        self.base = spark.read.text(base).first()[0] if path_exists(spark, base) else None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def has(self, name: str) -> bool:
        """Whether a table is stored, in this folder or where the warehouse began."""
        return path_exists(self.spark, self.path(name)) or bool(
            self.base and path_exists(self.spark, table_path(self.spark, self.base, name))
        )

    def read(self, name: str) -> DataFrame:
        """A table as it is now.

        Dimensions are whole in this folder once a load has written them.
        Facts of days that no load has touched, and the log from before, are
        read from where they are.  A day that has lost all its facts is stored
        as one row without id, so that none of an earlier time show.
        """
        path = self.path(name)
        first = self.typed(name, read_table(self.spark, self.base, name) if self.base else empty_table(self.spark, name))
        if not path_exists(self.spark, path):
            return first
        own = self.typed(name, self.spark.read.schema(self.schemas[name]).parquet(path).select(*self.schemas[name].names))
        if not self.base or name.startswith("dim_"):
            return own
        if name in ("fact_sales", "fact_stock"):
            days = self.loaded_days(name)
            first = first.where(~F.col(PARTITION_OF[name]).isin(days)) if days else first
            own = own.where("id is not null")
        return first.unionByName(own)

    def typed(self, name: str, stored: DataFrame) -> DataFrame:
        """A stored table with the columns of this kind of warehouse."""
        return stored

    def sales_batch(self, sales_extract: DataFrame) -> DataFrame:
        """What a load takes from the lines of sales files."""
        return C.prepare_sales_batch(sales_extract, None)

    def loaded_days(self, name: str) -> list[dt.date]:
        """The days of a fact table that loads have written to this folder."""
        path = self.path(name)
        return _collect_dates(self.spark.read.schema(SCHEMAS[name]).parquet(path), PARTITION_OF[name]) if path_exists(self.spark, path) else []

    def log_with_runs(self) -> DataFrame:
        """The upload log with ``load_run``, null for rows from before the first load."""
        parts = []
        if self.base:
            parts.append(read_table(self.spark, self.base, "upload_log").withColumn("load_run", F.lit(None).cast("string")))
        if path_exists(self.spark, self.path("upload_log")):
            parts.append(self.spark.read.parquet(self.path("upload_log")).select(*SCHEMAS["upload_log"].names, "load_run"))
        return reduce(DataFrame.unionByName, parts)

    def runs(self) -> DataFrame:
        path = self.path("_runs")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "request_id bigint, run_id string, state string")
        return self.spark.read.schema("request_id bigint, run_id string, state string").parquet(path)

    @classmethod
    def create_from(cls, spark: SparkSession, tables_dir: str, root: str) -> "Warehouse":
        """A new warehouse that begins with the stored tables of ``tables_dir``.

        Nothing is copied: loads write what they change to ``root`` and leave
        the tables where they are.
        """
        spark.createDataFrame([(tables_dir,)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(root, "_base"))
        return cls(spark, root)


def _collect_dates(df: DataFrame, col: str) -> list:
    """Distinct dates of a batch: bounded by the calendar, not by the data."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def _max_ids(tables: dict) -> dict:
    """Largest stored id of each table (0 when empty), read in one job."""
    parts = [df.select(F.lit(name).alias("t"), F.col("id")) for name, df in tables.items()]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    got = {r.t: r.m for r in ids.groupBy("t").agg(F.max("id").alias("m")).collect()}
    return {name: got.get(name) or 0 for name in tables}


def plan_run(
    wh: Warehouse,
    sales_extract: DataFrame,
    stock_extract: DataFrame,
    requests: DataFrame,
    all_requests: DataFrame,
    loaded_at: dt.datetime,
    fallback: dt.date,
) -> dict:
    """Compute every table a run changes, from the current warehouse and the run's requests.

    ``requests`` carries ``seq`` (queue order), ``ok`` and ``missing``.
    """
    dim_store, dim_brand = wh.read("dim_store"), wh.read("dim_brand")
    facts = {"fact_sales": wh.read("fact_sales"), "fact_stock": wh.read("fact_stock")}
    log_table = wh.read("upload_log")
    max_ids = _max_ids({"dim_store": dim_store, "dim_brand": dim_brand, "upload_log": log_table, **facts})
    ts = F.lit(loaded_at).cast("timestamp")

    sales_files = requests.where("upload_type = 'sales' AND ok").select(F.col("file_name").alias("source_file"))
    stock_files = requests.where("upload_type = 'stock' AND ok").select(F.col("file_name").alias("source_file"))
    sales_batch = wh.sales_batch(sales_extract.join(sales_files.distinct(), "source_file", "left_semi"))
    stock_batch = C.prepare_stock_batch(
        stock_extract.join(stock_files.distinct(), "source_file", "left_semi"), all_requests, fallback,
        check_headers=False,
    )
    sales_req = MG.request_batches(sales_batch, requests, "sales").persist()
    stock_req = MG.request_batches(stock_batch, requests, "stock").persist()

    # Dimensions: bounded by the number of stores and brands.
    both = sales_req.select(
        "seq", "id_store", "brand", "store_name", F.col("sale_date").alias("batch_date")
    ).unionByName(
        stock_req.select("seq", "id_store", "brand", "store_name", F.col("stock_date").alias("batch_date"))
    )
    # Merged dimensions are small and read by every fact merge: computed once.
    stores = MG.merge_stores(dim_store, both, max_ids["dim_store"]).persist()
    brands = MG.merge_brands(dim_brand, both, max_ids["dim_brand"]).persist()
    store_ids = stores.select(F.col("id").alias("store_id"), F.col("id_store").alias("sid"))
    brand_ids = brands.select(F.col("id").alias("brand_id"), "brand")

    out = {"dim_store": stores, "dim_brand": brands}
    counts, cached = [], [sales_req, stock_req, stores, brands]
    # Fact tables of upload types the run does not contain are left untouched.
    kinds = {r.upload_type for r in requests.where("ok").select("upload_type").distinct().collect()}
    for name, req, key, measures in (
        ("fact_sales", sales_req, wh.sales_key, MG.SALES_MEASURES),
        ("fact_stock", stock_req, MG.STOCK_KEY, MG.STOCK_MEASURES),
    ):
        if name.split("_")[1] not in kinds:
            continue
        date_col = key[0]
        touched = _collect_dates(req, date_col)
        current = facts[name]
        if name == "fact_stock":
            current = current.withColumn("error_new_units", F.coalesce("error_new_units", F.lit(0)).cast("bigint"))
        # Only touched days are read: a static partition filter on the day column.
        current_touched = current.where(F.col(date_col).isin(touched)) if touched else current.limit(0)
        current_named = MG.with_natural_keys(current_touched, dim_store, dim_brand)
        winners, c, joined = MG.merge_facts(req, current_named, key, measures)
        counts.append(c)
        cached.append(joined)
        inserted = MG.next_ids_by_date(
            winners.where(F.col("current_id").isNull()).drop("current_id"), max_ids[name], date_col,
            list(key),
        ).withColumn("action", F.lit("inserted"))
        updated = winners.where(F.col("current_id").isNotNull()).withColumnRenamed("current_id", "id").withColumn(
            "action", F.lit("updated")
        )
        written = (
            inserted.unionByName(updated)
            .join(store_ids, F.col("id_store") == F.col("sid"))
            .drop("sid")
            .join(brand_ids, "brand")
            .withColumn("uploaded_at", ts)
        )
        cols = wh.schemas[name].names
        kept = current_touched.join(updated.select("id"), "id", "left_anti").withColumn("action", F.lit("kept"))
        out[name] = written.select(*cols, "action").unionByName(kept.select(*cols, "action"))

    # One log row per request of the run.
    snap = snapshot_dates(all_requests, stock_extract, fallback).select(
        F.col("file_name"), F.col("snapshot_date")
    )
    log = requests
    if counts:
        all_counts = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
        log = log.join(all_counts, "request_id", "left")
    else:
        log = log.select(
            "*", F.lit(None).cast("bigint").alias("rows_inserted"), F.lit(None).cast("bigint").alias("rows_updated"),
            F.lit(None).cast("date").alias("newest_date"),
        )
    log = (
        log
        .join(snap, "file_name", "left")
        .select(
            "request_id", "seq", "upload_type", "file_name", "uploaded_by",
            F.when(F.col("ok"), "success").otherwise("failed").alias("status"),
            F.when(F.col("ok"), F.coalesce("rows_inserted", F.lit(0))).otherwise(0).cast("bigint").alias("rows_inserted"),
            F.when(F.col("ok"), F.coalesce("rows_updated", F.lit(0))).otherwise(0).cast("bigint").alias("rows_updated"),
            F.when(F.col("upload_type") == "stock", F.col("snapshot_date"))
            .when(F.col("ok"), F.col("newest_date")).alias("upload_date"),
            F.when(
                ~F.col("ok"),
                F.coalesce("file_error", F.concat(F.lit("Missing required columns: "), F.array_join("missing", ", "))),
            ).alias("error_message"),
        )
    )
    out["upload_log"] = MG.next_ids(log, max_ids["upload_log"], ["seq"]).withColumn("uploaded_at", ts)
    out["_cleanup"] = cached
    return out


def _run_id(request_ids: list) -> str:
    return hashlib.sha1(",".join(str(r) for r in sorted(request_ids)).encode()).hexdigest()[:16]


def _stage(wh: Warehouse, run_id: str, plan: dict, request_ids: list) -> None:
    stage = wh.path(f"_staging/{run_id}")
    for name in ("dim_store", "dim_brand", "fact_sales", "fact_stock", "upload_log"):
        if name in plan:
            plan[name].write.mode("overwrite").parquet(os.path.join(stage, name))
    for df in plan.get("_cleanup", []):
        df.unpersist()
    _mark(wh, run_id, request_ids, "staged")


def _mark(wh: Warehouse, run_id: str, request_ids: list, state: str) -> None:
    rows = [(int(r), run_id, state) for r in request_ids]
    df = wh.spark.createDataFrame(rows, "request_id bigint, run_id string, state string")
    df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_id", "state"
    ).parquet(wh.path("_runs"))


def _publish(wh: Warehouse, run_id: str) -> None:
    spark = wh.spark
    stage = wh.path(f"_staging/{run_id}")

    def staged(n):
        return spark.read.parquet(os.path.join(stage, n))

    for name in ("dim_store", "dim_brand"):
        staged(name).select(*[f.name for f in SCHEMAS[name].fields]).write.mode("overwrite").parquet(wh.path(name))
    for name in ("fact_sales", "fact_stock"):
        if not path_exists(spark, os.path.join(stage, name)):
            continue
        part = PARTITION_OF[name]
        rows = staged(name).select(*wh.schemas[name].names)
        (
            rows.hint("rebalance", part)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(wh.path(name))
        )
    log = staged("upload_log").select(*[f.name for f in SCHEMAS["upload_log"].fields]).withColumn(
        "load_run", F.lit(run_id)
    )
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load_run"
    ).parquet(wh.path("upload_log"))
    ids = [r.request_id for r in spark.read.parquet(wh.path("_runs")).where(
        (F.col("run_id") == run_id) & (F.col("state") == "staged")
    ).select("request_id").collect()]
    _mark(wh, run_id, ids, "published")


def recover(wh: Warehouse) -> list:
    """Publish runs that were staged but not published (after a stop). Returns their ids."""
    runs = wh.runs()
    states = runs.groupBy("run_id").agg(F.collect_set("state").alias("states")).collect()
    redo = [r.run_id for r in states if "staged" in r.states and "published" not in r.states]
    for run_id in redo:
        _publish(wh, run_id)
    return redo


def process_queue(
    spark: SparkSession,
    wh: Warehouse,
    upload_requests: DataFrame,
    sales_extract: DataFrame,
    stock_extract: DataFrame,
    *,
    upload_types=("sales", "stock"),
    requests_per_run: int | None = None,
    loaded_at: dt.datetime | None = None,
    fallback: dt.date = FALLBACK_SNAPSHOT_DATE,
    stop_after_stage: bool = False,
) -> list:
    """Load every pending request, in queue order, in runs of ``requests_per_run``.

    Returns the run ids processed.  ``stop_after_stage`` leaves the last run
    staged but unpublished, as a stop between the two steps would.
    """
    recover(wh)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    ordered = ordered_requests(upload_requests).where(F.col("upload_type").isin(*upload_types))
    done = wh.runs().where("state = 'published'").select("request_id")
    pending = ordered.join(done, "request_id", "left_anti")
    # The queue holds one row per submitted file: its order is collected, its lines are not.
    seqs = [r.seq for r in pending.select("seq").orderBy("seq").collect()]
    size = requests_per_run or max(len(seqs), 1)
    run_ids = []
    for start in range(0, len(seqs), size):
        chunk = seqs[start:start + size]
        reqs = pending.where(F.col("seq").between(chunk[0], chunk[-1])).persist()
        ids = [r.request_id for r in reqs.select("request_id").collect()]
        run_id = _run_id(ids)
        plan = plan_run(wh, sales_extract, stock_extract, reqs, upload_requests, loaded_at, fallback)
        _stage(wh, run_id, plan, ids)
        reqs.unpersist()
        run_ids.append(run_id)
        if stop_after_stage and start + size >= len(seqs):
            return run_ids
        _publish(wh, run_id)
    return run_ids


# ---------------------------------------------------------------------------
# Views of a loaded warehouse.


def facts_with_natural_keys(wh: Warehouse, name: str) -> DataFrame:
    fact = wh.read(name)
    named = MG.with_natural_keys(fact, wh.read("dim_store"), wh.read("dim_brand"))
    if name == "fact_sales":
        return named.select("sale_date", "id_store", "brand", "day_qty", "day_revenue")
    return named.select(
        "stock_date", "id_store", "brand", "new_stock",
        F.coalesce("error_new_units", F.lit(0)).cast("bigint").alias("error_new_units"),
        "demo_units", "stock_volume",
    )


def run_outcomes(wh: Warehouse, run_ids: list) -> DataFrame:
    """The log rows the given runs wrote, with their request ids."""
    frames = [wh.spark.read.parquet(wh.path(f"_staging/{r}/upload_log")) for r in run_ids]
    if not frames:
        return wh.spark.createDataFrame(
            [], "request_id bigint, upload_type string, status string, rows_inserted bigint, "
            "rows_updated bigint, upload_date date, error_message string"
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("request_id", "upload_type", "status", "rows_inserted", "rows_updated", "upload_date", "error_message")


def staged_table(wh: Warehouse, run_ids: list, name: str) -> DataFrame:
    """A table as the given runs staged it (runs that did not change it are skipped)."""
    paths = [wh.path(f"_staging/{r}/{name}") for r in run_ids]
    frames = [wh.spark.read.parquet(p) for p in paths if path_exists(wh.spark, p)]
    if not frames:
        return wh.spark.createDataFrame([], SCHEMAS[name]).withColumn("action", F.lit(None).cast("string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Jobs: load the queue of a folder of tables into a new warehouse.

def load_folder(spark: SparkSession, tables_dir: str, upload_types=("sales", "stock")):
    """Load the folder's queue into a new warehouse that begins with the folder's tables."""
    t = Tables(spark, tables_dir)
    wh = Warehouse.create_from(spark, tables_dir, work_folder(spark, "warehouse"))
    run_ids = process_queue(spark, wh, t.upload_requests, t.sales_extract, t.stock_extract, upload_types=upload_types)
    return wh, run_ids


def load_sales_extracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = load_folder(spark, tables_dir, ("sales",))
    return facts_with_natural_keys(wh, "fact_sales")


def load_stock_extracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = load_folder(spark, tables_dir, ("stock",))
    return facts_with_natural_keys(wh, "fact_stock")


def process_upload_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run_ids = load_folder(spark, tables_dir)
    return run_outcomes(wh, run_ids)


def load_audit_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = load_folder(spark, tables_dir)
    return wh.log_with_runs().select(
        "upload_type", "file_name", "upload_date", "uploaded_by", "rows_inserted", "rows_updated", "status",
        "error_message", F.coalesce(F.col("load_run") != "initial", F.lit(False)).alias("is_new"),
    )


def upsert_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run_ids = load_folder(spark, tables_dir)
    stores = wh.read("dim_store")
    if not run_ids:
        return stores.select("id_store", "id", "store_name", F.lit(False).alias("is_new"))
    new_ids = staged_table(wh, run_ids, "dim_store").where("is_new").select("id_store").distinct()
    return stores.join(new_ids.withColumn("is_new", F.lit(True)), "id_store", "left").select(
        "id_store", "id", "store_name", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


def upsert_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run_ids = load_folder(spark, tables_dir)
    brands = wh.read("dim_brand")
    if not run_ids:
        return brands.select("brand", "id", F.lit(False).alias("is_new"))
    new = staged_table(wh, run_ids, "dim_brand").where("is_new").select("brand").distinct()
    return brands.join(new.withColumn("is_new", F.lit(True)), "brand", "left").select(
        "brand", "id", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


def _upsert_view(spark, tables_dir, name, key, measures, extra=()):
    wh, run_ids = load_folder(spark, tables_dir)
    fact = wh.read(name)
    named = MG.with_natural_keys(fact, wh.read("dim_store"), wh.read("dim_brand"))
    if name == "fact_stock":
        named = named.withColumn("error_new_units", F.coalesce("error_new_units", F.lit(0)).cast("bigint"))
    actions = (
        staged_table(wh, run_ids, name).select("id", "action")
        if run_ids else spark.createDataFrame([], "id bigint, action string")
    )
    return named.join(actions, "id", "left").select(
        *key, "id", *measures, *extra, F.coalesce("action", F.lit("kept")).alias("action")
    )


def upsert_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_view(spark, tables_dir, "fact_sales", MG.SALES_KEY, MG.SALES_MEASURES, ("uploaded_by",))


def upsert_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_view(spark, tables_dir, "fact_stock", MG.STOCK_KEY, MG.STOCK_MEASURES)


def evolve_tables(wh: Warehouse) -> DataFrame:
    """Create missing warehouse tables empty and rewrite stock facts in the current schema.

    Rows written before error units existed get ``error_new_units = 0``; only
    partitions holding such rows are rewritten.
    """
    spark = wh.spark
    for name in ("dim_store", "dim_brand"):
        if not wh.has(name):
            spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(wh.path(name))
    for name in ("fact_sales", "fact_stock", "upload_log"):
        if not wh.has(name):
            part = PARTITION_OF[name]
            empty = spark.createDataFrame([], SCHEMAS[name])
            if part not in empty.columns:
                empty = empty.withColumn(part, F.lit(None).cast("string"))
            empty.write.mode("overwrite").partitionBy(part).parquet(wh.path(name))
    stock = wh.read("fact_stock")
    old_days = _collect_dates(stock.where(F.col("error_new_units").isNull()), "stock_date")
    if old_days:
        stage = wh.path("_staging/evolve-fact_stock")
        upgraded = stock.where(F.col("stock_date").isin(old_days)).withColumn(
            "error_new_units", F.coalesce("error_new_units", F.lit(0)).cast("bigint")
        )
        upgraded.write.mode("overwrite").parquet(stage)
        spark.read.parquet(stage).select(*[f.name for f in SCHEMAS["fact_stock"].fields]).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("stock_date").parquet(wh.path("fact_stock"))
    return wh.read("fact_stock")


def evolve_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stock facts of a folder's warehouse to the current schema."""
    wh = Warehouse.create_from(spark, tables_dir, work_folder(spark, "evolve"))
    return evolve_tables(wh)


def upsert_counts(tables: Tables, fallback: dt.date = FALLBACK_SNAPSHOT_DATE) -> DataFrame:
    """Dry run per file: keys a load of that file alone would insert and update."""
    reqs = ordered_requests(tables.upload_requests)
    files = reqs.groupBy("file_name").agg(
        F.first("upload_type").alias("upload_type"), F.bool_and("ok").alias("valid")
    )
    dim_store, dim_brand = tables.dim_store, tables.dim_brand
    sales = C.prepare_sales_batch(tables.sales_extract, None)
    stock = C.prepare_stock_batch(tables.stock_extract, tables.upload_requests, fallback, check_headers=False)
    cur_sales = MG.with_natural_keys(tables.fact_sales, dim_store, dim_brand).select(*MG.SALES_KEY).withColumn("hit", F.lit(True))
    cur_stock = MG.with_natural_keys(tables.fact_stock, dim_store, dim_brand).select(*MG.STOCK_KEY).withColumn("hit", F.lit(True))
    per_file = (
        sales.select("source_file", *MG.SALES_KEY).join(cur_sales, list(MG.SALES_KEY), "left")
        .select("source_file", "hit")
        .unionByName(stock.select("source_file", *MG.STOCK_KEY).join(cur_stock, list(MG.STOCK_KEY), "left").select("source_file", "hit"))
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count_if(F.col("hit").isNull()).alias("ins"), F.count_if(F.col("hit").isNotNull()).alias("upd"))
    )
    return files.join(per_file, "file_name", "left").select(
        "file_name", "upload_type", "valid",
        F.when(F.col("valid"), F.coalesce("ins", F.lit(0))).otherwise(0).cast("bigint").alias("would_insert"),
        F.when(F.col("valid"), F.coalesce("upd", F.lit(0))).otherwise(0).cast("bigint").alias("would_update"),
    )


def upsert_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_counts(Tables(spark, tables_dir))


def daily_refresh(
    spark: SparkSession, wh: Warehouse, upload_requests, sales_extract, stock_extract, out_dir: str,
    today: dt.date | None = None,
) -> DataFrame:
    """The daily flow: load the queue, then publish both reports for the default dates.

    D is the newest sales date and K the newest snapshot date of the loaded
    warehouse (a missing snapshot is reported as zero stock, not refused).
    """
    from gudang.plans import analytics, brand_report, dashboard
    from gudang.plans.periods import TODAY

    process_queue(spark, wh, upload_requests, sales_extract, stock_extract)
    fact_sales, fact_stock = wh.read("fact_sales"), wh.read("fact_stock")
    dates = analytics.latest_dates(fact_sales, fact_stock, today or TODAY).first()
    d = dates.latest_sale_date
    newest = dates.latest_stock_date
    k = newest or d
    dashboard.publish_reports(
        fact_sales, fact_stock, wh.read("dim_store"), wh.read("dim_brand"), d, k, out_dir, require_snapshot=False
    )
    report = brand_report.brand_report(fact_sales, fact_stock, wh.read("dim_brand"), d, k)
    return report.select(
        F.lit(d).cast("date").alias("report_date"), F.lit(newest).cast("date").alias("snapshot_date"), *report.columns
    )


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = load_folder(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return daily_refresh(
        spark, wh, t.upload_requests, t.sales_extract, t.stock_extract, work_folder(spark, "reports")
    )
