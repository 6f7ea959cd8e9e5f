"""Connected components of a graph, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.session import checkpoint_root


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge: ``node``, ``component`` (its smallest node).

    Alternates two steps: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself to it.  The
    number of rounds grows with the logarithm of the longest chain, not with
    its length.  Each round is checkpointed, so a lost executor costs one
    round at most.  Edges with a null end and from a node to itself link nothing.
    """
    checkpoint_root(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    links = edges.where(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
        lower = links.join(smallest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = smallest.select("hi", F.col("m").alias("lo")).union(lower).distinct().checkpoint()
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def connected_components(pairs: DataFrame, node: str, key: str) -> DataFrame:
    """Group nodes that share a key, following chains; ``group_id`` is the smallest node.

    ``pairs`` holds (node, key) rows; a null key marks a node with no link.
    Every node is linked to the smallest node of each of its keys, so a key
    that very many nodes share adds one edge for each of them, no more.
    """
    links = pairs.where(F.col(key).isNotNull()).select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    first = links.groupBy("k").agg(F.min("n").alias("first"))
    found = components(links.join(first, "k").select("n", "first"), "n", "first")
    return (
        pairs.select(node)
        .distinct()
        .join(found.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("component", node).alias("group_id"))
    )
