"""Stored steps: same rows, no shuffle files left, and the session as it was."""

import os

from pyspark.sql import functions as F

from gudang.session import store, work_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for folder in manager.localDirsString() for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_store_keeps_rows_and_drops_shuffle_files(spark):
    before, files = (spark.conf.get(CLEANUP), spark.conf.get(ROWS)), shuffle_files(spark)
    sums = spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("k")).agg(F.sum("id").alias("s"))
    stored = store(sums, f"{work_folder(spark, 'test')}/sums")
    assert sorted(map(tuple, stored.collect())) == [(k, sum(range(k, 1000, 10))) for k in range(10)]
    assert shuffle_files(spark) <= files
    assert (spark.conf.get(CLEANUP), spark.conf.get(ROWS)) == before
