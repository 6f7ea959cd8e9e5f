"""Exact medians of groups of any size, without collecting a group's values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group's distinct values are looked at in this many ranges at most.
RANGES = 256


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median ``value`` of each group of ``keys``: the mean of the middle two where the count is even.

    Equal values are counted before anything else.  The distinct values of a
    group are then dealt into ranges between its approximate quantiles.  The
    sizes of the ranges tell in which one the middle lies and at which place,
    and only that range is put in order.  So a group of any size is spread
    over many tasks, and the result is exact however good the quantiles are.
    Null values don't count, and a group without others has no row.
    """
    x = F.col(value)
    counts = rows.where(x.isNotNull()).groupBy(*keys, x.alias("value")).agg(F.count("*").alias("n"))
    edges = counts.groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 4 * RANGES))).alias("edges")
    )
    # A value's range: how many edges lie below it.
    ranged = counts.join(edges, keys).withColumn("range", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    sizes = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("size"))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("size").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The places, from 1, of the lower and the upper middle value.
    total = F.sum("size").over(group)
    middles = sizes.select(*keys, "range", "size", before.alias("before"), F.floor((total + 1) / 2).alias("low"), F.floor(total / 2 + 1).alias("high"))
    held = lambda place: (F.col(place) > F.col("before")) & (F.col(place) <= F.col("before") + F.col("size"))
    near = ranged.join(middles.where(held("low") | held("high")), [*keys, "range"])
    so_far = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value")) + F.col("before")
    reached = near.withColumn("upto", so_far)
    at = lambda place: F.max(F.when((F.col(place) <= F.col("upto")) & (F.col(place) > F.col("upto") - F.col("n")), F.col("value")))
    return reached.groupBy(*keys).agg(((at("low") + at("high")) / 2).alias("median"))
