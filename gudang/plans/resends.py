"""Sales files that were sent again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.operators.cleaning import prepare_sales_batch
from gudang.operators.merges import SALES_KEY
from gudang.operators.requests import SALES_COLUMNS
from gudang.operators.set_overlap import overlapping_sets
from gudang.session import store, work_folder
from gudang.sources.tables import Tables

# Two files are copies of one another from this similarity on.
COPY_PERCENT = 30


def renamed_resends(sales_extract: DataFrame, upload_requests: DataFrame, percent: int = COPY_PERCENT) -> DataFrame:
    """Pairs of sales files with many lines in common, and the daily facts that the newer one lacks.

    Lines are compared by their whole raw content, wherever they stand and
    however often; a null field equals only a null field.  The file whose last
    request came first is the older one.  ``dropped_keys`` counts its facts
    that a load of the newer file leaves standing.  Files that nobody asked to
    load as sales don't count.
    """
    folder = work_folder(sales_extract.sparkSession, "resends")
    order = F.struct("requested_at", "request_id")
    files = upload_requests.where("upload_type = 'sales'").groupBy(F.col("file_name").alias("source_file")).agg(F.max(order).alias("sent"))
    content = F.unhex(F.md5(F.to_json(F.struct(*SALES_COLUMNS.values()))))
    lines = sales_extract.select("source_file", content.alias("item")).join(files, "source_file")
    members = store(lines.select(F.col("sent.request_id").alias("owner"), "item").distinct(), f"{folder}/lines")
    pairs = store(overlapping_sets(members, percent), f"{folder}/pairs")

    names = files.select(F.col("sent.request_id").alias("id"), "sent", "source_file")
    a, b = (names.select(F.col("id").alias(side), F.struct("sent", "source_file").alias(f"file_{side}")) for side in "ab")
    ends = [F.struct(F.col(f"file_{s}.sent"), F.col(f"file_{s}.source_file").alias("name"), F.col(f"size_{s}").alias("lines")) for s in "ab"]
    ordered = pairs.join(a, "a").join(b, "b").select(F.least(*ends).alias("older"), F.greatest(*ends).alias("newer"), "shared")
    found = ordered.select(
        F.col("older.name").alias("older_file"), F.col("newer.name").alias("newer_file"), F.col("older.lines").alias("older_lines"),
        F.col("newer.lines").alias("newer_lines"), F.col("shared").alias("shared_lines"),
        (F.col("shared") / (F.col("older.lines") + F.col("newer.lines") - F.col("shared"))).alias("similarity"),
    )

    both = ["older_file", "newer_file"]
    paired = found.select(F.explode(F.array(*both)).alias("source_file")).distinct()
    keys = prepare_sales_batch(sales_extract.join(paired, "source_file", "left_semi"), upload_requests).select("source_file", *SALES_KEY)
    older = found.select(*both).join(keys.withColumnRenamed("source_file", "older_file"), "older_file")
    dropped = older.join(keys.withColumnRenamed("source_file", "newer_file"), ["newer_file", *SALES_KEY], "left_anti").groupBy(*both).agg(F.count("*").alias("dropped"))
    return found.join(dropped, both, "left").withColumn("dropped_keys", F.coalesce("dropped", F.lit(0))).drop("dropped")


def renamed_resends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return renamed_resends(t.sales_extract, t.upload_requests)
