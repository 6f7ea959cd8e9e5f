"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of each group form a binary tree of SHA-256 digests over their
leaves; the roots of the groups form another tree, whose root stands for the
whole dataset.  Trees are cut into blocks, aligned subtrees of a fixed height.
A block is built in one task, and the roots of blocks are the leaves of the
blocks above, until one is left.

A block stores its digests in van Emde Boas order: the tree is split at half
its height, the top comes first, then each subtree below, and all of them are
stored in the same way.  Nodes that lie near each other on a path are thus near
in memory at every scale.  ``address`` finds any node by arithmetic; building a
block and reading siblings both use it.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gudang.llm.text import crc32_remainder
from gudang.session import work_folder

# Levels of a block above its leaves.
HEIGHT = 12
DIGEST = 64  # hex digits
ALL = "all"  # the name of the tree over all groups

_NODE = "struct<rank:long,digest:string,doc_id:long,changed:string>"
_BLOCK = f"tree string, block long, count long, nodes array<{_NODE}>, cells string"


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in a complete tree of so many levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        at += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


def block_levels(count: int, height: int) -> int:
    """Levels of a block, at most ``height`` above its leaves, of a tree with ``count`` nodes where the block begins."""
    return 1 + min(height, (count - 1).bit_length())


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_block(digests: list[str], levels: int) -> str:
    """The cells of a block over its leaves; nodes beyond the last leaf stay blank."""
    cells = [" " * DIGEST] * ((1 << levels) - 1)
    width = len(digests)
    for at, digest in zip(address(levels, levels - 1, np.arange(width)), digests):
        cells[at] = digest
    for depth in range(levels - 2, -1, -1):
        below = address(levels, depth + 1, np.arange(width)).tolist()
        width = (width + 1) // 2
        for i, at in enumerate(address(levels, depth, np.arange(width)).tolist()):
            cells[at] = _hash("".join(cells[k] for k in below[2 * i : 2 * i + 2]))
    return "".join(cells)


def block_paths(cells: str, levels: int, width: int) -> list[list[str]]:
    """For each leaf of a block its siblings up to the block's root.

    A step is ``L`` or ``R``, the side of the sibling, and its digest, or
    empty where a node has no sibling.
    """
    steps: list[list[str]] = [[] for _ in range(width)]
    leaves, count = np.arange(width), width
    for depth in range(levels - 1, 0, -1):
        own = leaves >> (levels - 1 - depth)
        other = own ^ 1
        places = (address(levels, depth, other) * DIGEST).tolist()
        for path, at, left, there in zip(steps, places, (other < own).tolist(), (other < count).tolist()):
            path.append(("L" if left else "R") + cells[at : at + DIGEST] if there else "")
        count = (count + 1) // 2
    return steps


def fold(digest: str, path: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for step in path:
        side, other = step[:1], step[1:]
        digest = _hash(other + digest if side == "L" else digest + other)
    return digest


def leaf(values: list[Column]) -> Column:
    """The digest of a row's values, each as its length in bytes and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame, path: str) -> DataFrame:
    """Number the nodes of each tree (``rank``) in order of ``doc_id``, name and digest, and add the tree's ``count``.

    Rows are range-sorted over all partitions.  Each partition adds what the
    partitions before it have of a tree, so a large tree needs no task of its own.
    """
    order = ["tree", "doc_id", "name", "digest", "changed"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("count"))
    return placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("place") - F.col("first") + F.col("before")).drop("part", "place", "first", "before")


def _blocks(nodes: DataFrame, path: str) -> DataFrame:
    """The blocks of one level of all trees, written to ``path``."""

    def build(batches):
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                digests = row.column(3).flatten().field("digest").to_pylist()
                cells = build_block(digests, block_levels(row.column(2)[0].as_py(), HEIGHT))
                yield pa.record_batch([*row.columns, pa.array([cells])], [*row.schema.names, "cells"])

    node = F.struct("rank", "digest", "doc_id", "changed").cast(_NODE)
    grouped = nodes.groupBy("tree", F.shiftright("rank", HEIGHT).alias("block")).agg(F.first("count").alias("count"), F.sort_array(F.collect_list(node)).alias("nodes"))
    grouped.select("tree", "block", "count", "nodes").mapInArrow(build, _BLOCK).write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def build_trees(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all levels, the lowest first, and the root of each ``tree``."""
    levels, roots = [], []
    while True:
        blocks = _blocks(nodes, f"{folder}/{len(levels)}")
        levels.append(blocks)
        top = F.substring("cells", 1, DIGEST)
        several = F.col("count") > 1 << HEIGHT
        roots.append(blocks.where(~several).select("tree", top.alias("root")))
        above = blocks.where(several)
        if above.isEmpty():
            return levels, reduce(DataFrame.union, roots)
        none = F.lit(None)
        nodes = above.select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("count") / (1 << HEIGHT)).alias("count"), top.alias("digest"), none.alias("doc_id"), none.alias("changed")
        )


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks of all trees, each with ``above``: the siblings from its root to the last root.

    ``above`` holds ``tree``, its root ``subroot`` and the siblings of that (``above``).
    """

    def descend(batches):
        for batch in batches:
            for row in batch.to_pylist():
                paths = block_paths(row["cells"], block_levels(row["count"], HEIGHT), row["width"])
                first = row["block"] << HEIGHT
                columns = [[row["tree"]] * len(paths), range(first, first + len(paths)), [row["subroot"]] * len(paths), [p + row["above"] for p in paths]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())))], ["tree", "block", "subroot", "above"])

    known = None
    for blocks in reversed(levels):
        single = F.col("count") <= 1 << HEIGHT
        found = blocks.where(single).join(above, "tree")
        if known is not None:
            found = found.unionByName(blocks.where(~single).join(known, ["tree", "block"]))
        narrow = found.select("tree", "block", "count", "cells", F.size("nodes").alias("width"), "subroot", "above")
        known = narrow.mapInArrow(descend, "tree string, block long, subroot string, above array<string>")
    return found


def prove(documents: DataFrame, group: str, values: list[str], changed: dict[str, Column], key: str = "doc_id") -> DataFrame:
    """Build the manifest of a table and check every row against it.

    Leaves are digests of ``values``.  ``changed`` replaces some of them, as
    if a row had been altered after the manifest was made.  Returns for every
    row ``doc_id``, ``leaf``, ``subroot`` (its group's), ``root``,
    ``proof_sha256`` (of all its siblings, from the leaf to the root),
    ``folded_root`` (what the changed leaf and the siblings lead to) and
    ``verified`` (whether that is the root).

    Rows count in order of ``key``, null first; rows that share one follow
    the order of their digests.  Groups count in order of their names, null
    first.  Equal rows are leaves of their own.  Other columns are ignored,
    and an empty table gives no row.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "manifest")
    own = documents.select(
        # Names are marked, so that the null group differs from an empty name and comes first.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).cast("long").alias("doc_id"),
        F.lit(None).cast("string").alias("name"),
        leaf([F.col(c) for c in values]).alias("digest"),
        leaf([changed.get(c, F.col(c)) for c in values]).alias("changed"),
    )
    levels, subroots = build_trees(_ranked(own, f"{folder}/leaves"), f"{folder}/rows")
    named = subroots.select(F.lit(ALL).alias("tree"), F.lit(None).cast("long").alias("doc_id"), F.col("tree").alias("name"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("changed"))
    groups = _ranked(named, f"{folder}/groups")
    upper, roots = build_trees(groups, f"{folder}/top")
    root = roots.first()
    if root is None:
        return spark.createDataFrame([], _PROOF)

    def own_paths(batches):
        """The siblings of each group's root."""
        for batch in batches:
            for row in batch.to_pylist():
                paths = block_paths(row["cells"], block_levels(row["count"], HEIGHT), len(row["nodes"]))
                ranks = [n["rank"] for n in row["nodes"]]
                yield pa.record_batch([pa.array(ranks), pa.array([p + row["above"] for p in paths], pa.list_(pa.string()))], ["rank", "above"])

    start = spark.range(1).select(F.lit(ALL).alias("tree"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("above"))
    above_groups = _with_paths(upper, start).select("cells", "count", "nodes", "above").mapInArrow(own_paths, "rank long, above array<string>")
    above = groups.join(above_groups, "rank").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "above")

    whole = root["root"]

    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for node, path in zip(row["nodes"], block_paths(row["cells"], block_levels(row["count"], HEIGHT), len(row["nodes"]))):
                    path += row["above"]
                    folded = fold(node["changed"], path)
                    rows.append((node["doc_id"], node["digest"], row["subroot"], whole, _hash("".join(step[1:] for step in path)), folded, folded == whole))
                kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in _PROOF.split(", ")])

    return _with_paths(levels, above).select("cells", "count", "nodes", "subroot", "above").mapInArrow(check, _PROOF)


_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def altered(key: Column, folds: int = 7) -> Column:
    """Which rows an audit alters, to see that the manifest notices: one in ``folds``, by the CRC-32 of their key."""
    return crc32_remainder(key, folds) == 0
