"""Structured Streaming ingest of arriving extract files into the warehouse.

Extract files land in a folder (one Parquet file of text rows per
uploaded file).  A file-source stream picks them up oldest first, and
``foreachBatch`` loads each micro-batch with the same staged, idempotent
loader as the batch jobs, using the file's first upload request.  A batch
takes as many files as its size allows.  The loader applies them one after
another in the order of their requests and logs each on its own, so how many
share a batch changes no result; it only saves the fixed cost of a load.

Exactly once, across restarts: the stream's checkpoint records which files
were handed to which batch, and the loader records which requests it
published.  A batch replayed after a stop finds its requests published (or
staged, and publishes them) and changes nothing else.

A file that lands before anyone has asked to load it waits in the warehouse
folder.  It loads with the first batch, or the next start of the stream,
after its request has come.

With ``live_totals_dir`` every batch also refreshes a per-day, per-brand
totals table: the days a file touched are recomputed from the loaded facts
and overwritten (dynamic partition overwrite), so late lines update their
own past days and no day is ever closed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gudang.functions.measures import REVENUE_SUM, zero_if_null
from gudang.functions.parse import parse_sale_date
from gudang.operators.merges import with_natural_keys
from gudang.plans.loading import Warehouse, process_queue
from gudang.sources.tables import path_exists
from gudang.plans.periods import FALLBACK_SNAPSHOT_DATE
from gudang.sources.tables import SALES_EXTRACT, STOCK_EXTRACT

SCHEMA_OF = {"sales": SALES_EXTRACT, "stock": STOCK_EXTRACT}
# Size of the files that one batch takes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def first_requests(upload_requests: DataFrame, upload_type: str) -> DataFrame:
    """One request per file: the file's earliest, which decides its place in arrival order."""
    req = upload_requests.where(F.col("upload_type") == upload_type)
    first = req.groupBy("file_name").agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
    return req.join(first.select("file_name", F.col("first.request_id").alias("request_id")), ["file_name", "request_id"])


def refresh_live_totals(wh: Warehouse, days: list | None, live_totals_dir: str) -> None:
    """Recompute (sale_date, brand) totals of the given days (all days if None) from the loaded facts."""
    if days is not None and not days:
        return
    facts = wh.read("fact_sales")
    if days is not None:
        facts = facts.where(F.col("sale_date").isin(days))
    named = with_natural_keys(facts, wh.read("dim_store"), wh.read("dim_brand"))
    totals = named.groupBy("sale_date", "brand").agg(
        zero_if_null(F.sum("day_qty"), "bigint").alias("qty"),
        zero_if_null(F.sum("day_revenue"), REVENUE_SUM).alias("revenue"),
    )
    (
        totals.select("brand", "qty", "revenue", "sale_date")
        .hint("rebalance", "sale_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .parquet(live_totals_dir)
    )


def keep_waiting(wh: Warehouse, lines: DataFrame, upload_type: str) -> None:
    """Store the lines of files that have no request yet; a file that is stored again replaces itself."""
    stored = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
    stored.parquet(wh.path(f"_waiting/{upload_type}"))


def no_longer_waiting(wh: Warehouse, requests: DataFrame, upload_type: str) -> DataFrame | None:
    """The lines of waiting files whose request has come and isn't loaded, or None."""
    path = wh.path(f"_waiting/{upload_type}")
    if not path_exists(wh.spark, path):
        return None
    waiting = wh.spark.read.schema(SCHEMA_OF[upload_type]).parquet(path).select(*SCHEMA_OF[upload_type].names)
    loaded = wh.runs().where("state = 'published'").select("request_id")
    due = requests.join(loaded, "request_id", "left_anti").join(waiting.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
    # One name for each waiting file; they pick the folders that are read.
    names = [r.file_name for r in due.select("file_name").distinct().collect()]
    return waiting.where(F.col("source_file").isin(names)) if names else None


def ingest_stream(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    upload_requests: DataFrame | Callable[[], DataFrame],
    upload_type: str,
    checkpoint_dir: str,
    *,
    live_totals_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    loaded_at: dt.datetime | None = None,
    fallback: dt.date = FALLBACK_SNAPSHOT_DATE,
) -> StreamingQuery:
    """Start the ingest stream of one upload type; returns the running query.

    A batch takes files of ``BATCH_BYTES`` in all, or ``max_files_per_trigger``
    files if given, and applies them one after another in arrival order.
    Give ``upload_requests`` as a function that reads the queue if requests
    may come while the stream runs: each batch calls it.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    queue = upload_requests if callable(upload_requests) else lambda: upload_requests
    if live_totals_dir and upload_type == "sales" and not path_exists(spark, live_totals_dir):
        refresh_live_totals(wh, None, live_totals_dir)
    empty = {t: spark.createDataFrame([], SCHEMA_OF[t]) for t in SCHEMA_OF}

    def load(lines: DataFrame, requests: DataFrame) -> None:
        """Load those requests whose files are among the lines."""
        extracts = {**empty, upload_type: lines}
        landed = requests.join(lines.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi").persist()
        process_queue(
            spark, wh, landed, extracts["sales"], extracts["stock"],
            upload_types=(upload_type,), loaded_at=loaded_at, fallback=fallback,
        )
        landed.unpersist()
        if live_totals_dir and upload_type == "sales":
            days = lines.select(parse_sale_date("date_text")).distinct().collect()
            refresh_live_totals(wh, sorted(r[0] for r in days if r[0] is not None), live_totals_dir)

    def load_late_requests(requests: DataFrame) -> None:
        lines = no_longer_waiting(wh, requests, upload_type)
        if lines is not None:
            load(lines, requests)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        requests = first_requests(queue(), upload_type)
        load_late_requests(requests)
        asked = requests.select(F.col("file_name").alias("source_file"))
        ready, early = batch, batch.join(asked, "source_file", "left_anti")
        if not early.isEmpty():
            keep_waiting(wh, early.select(*batch.columns), upload_type)
            ready = batch.join(asked, "source_file", "left_semi").select(*batch.columns)
        if not ready.isEmpty():
            load(ready, requests)
        batch.unpersist()

    load_late_requests(first_requests(queue(), upload_type))
    stream = (
        spark.readStream.schema(SCHEMA_OF[upload_type])
        .option(*limit)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_live_totals(spark: SparkSession, live_totals_dir: str) -> DataFrame:
    return spark.read.schema(
        f"brand string, qty bigint, revenue {REVENUE_SUM}, sale_date date"
    ).parquet(live_totals_dir).select("sale_date", "brand", "qty", "revenue")
