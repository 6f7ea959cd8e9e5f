"""Mixing sources of text by weights that change over the course of training.

Every source has a weight at the start and one at the end of training and
changes evenly between them.  The integral of its weight is its share of the
mix.  A document's place within its source is where the cumulative demand for
this source's words reaches it; inverting that demand gives the time in
training, from 0 to 1, at which the document is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Start and end weights of sources in the order of their names, repeating; they average 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
# Words in the mix for each word in the sources.
BUDGET = 1.5
# How often a source, and so a document, is used at most.
MAX_REPEATS = 2
# About how many documents are put in order together.
BLOCK_ROWS = 20_000


def source_targets(sizes: list[int], weights: list[float], budget: float, max_repeats: int) -> list[float]:
    """Share ``budget`` words by weight; what a source can't take goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    left = budget
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def mix(documents: DataFrame, schedules=SCHEDULES, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often and when each document is used.

    ``documents`` has ``source`` and ``size`` (words); other columns stay, but
    for those named like an added one.  Adds ``source_size``, ``target``
    (words wanted from the source), ``taken`` (words taken from the document,
    repeats counted) and ``positions`` (the times at which it is due, one for
    each use).  Sources count in order of their names by code point; rows
    without a source are a source of their own, the last.  A source's taken
    words differ from its target by less than one document.  Documents come
    in an order that depends on the whole row, so reruns agree.

    Only one row for each source comes to the driver.  A large source is cut
    into blocks, whose sums give each block its offset.
    """
    spark = documents.sparkSession
    added = ("source_size", "target", "taken", "positions", "blocks", "start", "end", "order", "block", "offset", "before")
    own = documents.drop(*added)
    found = own.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    weights = [schedules[i % len(schedules)] for i in range(len(found))]
    sizes = [r["size"] or 0 for r in found]
    targets = source_targets(sizes, [(a + b) / 2 for a, b in weights], budget * sum(sizes), max_repeats)
    sources = spark.createDataFrame(
        [(r["source"], size, target, -(-r["rows"] // BLOCK_ROWS), *w) for r, size, target, w in zip(found, sizes, targets, weights)],
        "name string, source_size long, target double, blocks long, start double, end double",
    )

    order = F.xxhash64(F.lit("order"), *[own[c] for c, kind in own.dtypes if "map<" not in kind])
    joined = own.join(sources, own["source"].eqNullSafe(sources["name"])).drop("name").withColumn("order", order)
    dealt = joined.withColumn("block", F.pmod(F.shiftright("order", 20), F.col("blocks")))
    sums = dealt.groupBy("source", "block").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("s"), F.col("block").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    placed = dealt.join(offsets, dealt["source"].eqNullSafe(offsets["s"]) & (dealt["block"] == offsets["b"])).drop("s", "b")
    so_far = Window.partitionBy("source", "block").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The middle of the document in its source's words.
    middle = F.col("offset") + F.sum("size").over(so_far) - F.col("size") / 2
    uses = F.filter(
        F.transform(F.array(*[F.lit(k) for k in range(max_repeats)]), lambda k: (k * F.col("source_size") + F.col("before")) / F.col("target")),
        lambda share: share < 1,
    )
    # The share s of the demand is met at the time t with s = ((1 + a) t - a t^2), where weights fall from 1 + a to 1 - a.
    a = (F.col("start") - F.col("end")) / (F.col("start") + F.col("end"))
    due = F.transform("positions", lambda s: 2 * s / ((1 + a) + F.sqrt(F.greatest((1 + a) * (1 + a) - 4 * a * s, F.lit(0.0)))))
    return (
        placed.withColumn("before", middle)
        .withColumn("positions", F.when(F.col("target") > 0, uses).otherwise(F.array().cast("array<double>")))
        .withColumn("taken", F.size("positions") * F.col("size"))
        .withColumn("positions", due)
        .drop("blocks", "start", "end", "order", "block", "offset", "before")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, sorted by ``position`` over all partitions."""
    used = mixed.select(*[c for c in mixed.columns if c not in ("positions", "position")], F.explode("positions").alias("position"))
    return used.repartitionByRange("position").sortWithinPartitions("position")
