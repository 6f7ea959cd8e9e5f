"""Pairs of large sets that have much in common, such as the lines of two files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_sets(members: DataFrame, percent: int) -> DataFrame:
    """Every two sets whose Jaccard similarity is at least ``percent`` of a hundred.

    ``members`` has a row for each ``owner`` and ``item``, without repeats; it
    is read several times, so store it first.  Returns ``a`` < ``b``, their
    sizes ``size_a`` and ``size_b``, and how many items they ``shared``.

    Sets are not compared all with all.  Two similar sets share at least
    ``percent`` of the larger one's items.  The rarest of those is therefore
    an item that leaves that many others in its set which are as common or
    commoner.  Only such items bring sets together, so what nearly every set
    holds (a blank line, say) pairs only sets that hold little else.
    """
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    owners = members.groupBy("item").agg(F.count("*").alias("owners")).where("owners > 1")
    held = members.join(owners, "item")
    # One row for each set and number of owners: at most as many as there are sets.
    commoner = Window.partitionBy("owner").orderBy(F.desc("owners"))
    levels = held.groupBy("owner", "owners").agg(F.count("*").alias("n")).withColumn("left", F.sum("n").over(commoner))
    telling = levels.join(sizes, "owner").where(100 * F.col("left") >= percent * F.col("size")).select("owner", "owners", "size")
    marks = held.join(telling, ["owner", "owners"]).select("item", "owner", "size")

    x, y = marks.alias("x"), marks.alias("y")
    near = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    met = x.join(y, (F.col("x.item") == F.col("y.item")) & (F.col("x.owner") < F.col("y.owner")) & near)
    pairs = met.select(F.col("x.owner").alias("a"), F.col("y.owner").alias("b"), F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b")).distinct()

    of_a = pairs.join(held.select(F.col("owner").alias("a"), "item"), "a")
    shared = of_a.join(held.select(F.col("owner").alias("b"), "item"), ["b", "item"]).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared")))
