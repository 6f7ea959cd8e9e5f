"""Similarity join of documents on their word shingles, with a prefix tree.

Documents are similar when the Jaccard similarity of their shingle sets
reaches a threshold.  The join is exact: it loses no link.

1. All shingle sets are put in one order, rare shingles first, and each
   document is given the start of its set as signatures.  Similar documents
   have several in common (see ``shingles.signatures``).
2. Documents are compared with the first one that has the same signatures.
3. Documents that may share enough signatures but are still in different
   groups are compared with each other.  They meet by the signatures that few
   documents have (see ``meetings``).

Each comparison puts one document's partners into a prefix tree of ordered
shingle sets and walks it with that document's set.  Partners share the
overlap of their common path, and a branch ends as soon as what remains of
the sets can't reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gudang.llm import shingles
from gudang.llm.memory import frugal, frugal_group
from gudang.llm.text import lower_ascii, word_hashes
from gudang.operators.graph import components
from gudang.session import discard, store, work_folder

WIDTH = 4
PERCENT = 85
# About how many shingles one tree holds; more partners are split over several trees.
TREE_SHINGLES = 1 << 18
# Frequency tables are summed in blocks of cells, so many tables at a time.
BLOCK_CELLS = 1 << 16
TABLES = 256


class PrefixTree:
    """Sets of ordered numbers; sets that begin alike share their nodes."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        """Numbers are ordered by how many sets hold them, so that similar sets share long paths."""
        self.percent = percent
        self.universe, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        ends = np.cumsum([len(s) for s in sets])[:-1]
        self.sets = [np.sort(s) for s in np.split(self.rank[at], ends)]
        self.root = self._grow()

    def _grow(self) -> tuple:
        """A node: its numbers, the least and largest size of a set at or below it, its children, sets that end here."""
        root: list = []
        todo = [(list(range(len(self.sets))), 0, root)]
        while todo:
            group, start, out = todo.pop()
            shortest = min(len(self.sets[i]) for i in group)
            first, end = self.sets[group[0]], shortest
            for i in group[1:]:
                differ = np.flatnonzero(self.sets[i][start:end] != first[start:end])
                if len(differ):
                    end = start + int(differ[0])
            sizes = [len(self.sets[i]) for i in group]
            children: list = []
            below: dict[int, list[int]] = {}
            for i in group:
                if len(self.sets[i]) > end:
                    below.setdefault(int(self.sets[i][end]), []).append(i)
            out.append((first[start:end], min(sizes), max(sizes), children, [i for i in group if len(self.sets[i]) == end]))
            todo += [(g, end, children) for g in below.values()]
        return root[0]

    def similar(self, query: np.ndarray) -> list[int]:
        """The places of all sets whose similarity with the query reaches the threshold."""
        at = np.searchsorted(self.universe, query)
        at[at == len(self.universe)] = 0
        held = np.zeros(len(self.universe) + 1, bool)
        held[self.rank[at[self.universe[at] == query]]] = True
        left = np.concatenate([np.cumsum(held[::-1])[::-1], [0]])  # of the query's numbers from a rank on
        found, todo = [], [(self.root, 0, 0)]
        while todo:
            (path, least, most, children, here), depth, overlap = todo.pop()
            if len(path):
                overlap += int(np.count_nonzero(held[path]))
                depth += len(path)
            rest = int(left[path[-1] + 1]) if len(path) else int(left[0])
            if not self._enough(overlap + rest, len(query), least) or not self._enough(overlap + most - depth, len(query), most):
                continue
            if here and self._enough(overlap, len(query), depth):
                found += here
            todo += [(child, depth, overlap) for child in children]
        return found

    def _enough(self, shared: int, a: int, b: int) -> bool:
        return 100 * shared >= self.percent * (a + b - shared)


def shingle_sets(documents: DataFrame, text: Column, width: int = WIDTH) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for empty ones) and packed ``shingles``."""

    @frugal
    def measure(batches):
        for batch in batches:
            values, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            sizes, keys, packed = [], [], []
            for i in range(batch.num_rows):
                s = shingles.shingle_set(values[ends[i] : ends[i + 1]], width)
                sums = [int(shingles.mix(s ^ np.uint64(k)).sum(dtype=np.uint64)) for k in (1, 2)]
                sizes.append(len(s))
                keys.append(b"".join(x.to_bytes(8, "little") for x in sums) if len(s) else None)
                packed.append(shingles.pack(s))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "shingles"])

    hashed = documents.select(F.col("doc_id").cast("long"), word_hashes(lower_ascii(text)).alias("words"))
    return hashed.mapInArrow(measure, "doc_id long, n_shingles long, set_key binary, shingles binary")


def cell_frequencies(sets: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash cell are in all documents, in steps of an eighth of a power of two.

    Tasks count their own documents; the tables are then added, a bounded
    number at a time, until one is left.  Its size doesn't depend on the data.
    """
    kind = "part long, block long, counts binary"

    def rows(part, blocks, tables):
        # The narrowest type that holds the counts; its width tells the reader which.
        counts = [t.astype(np.min_scalar_type(int(t.max()))).tobytes() for t in tables]
        return [pa.array([part] * len(counts), pa.int64()), pa.array(blocks, pa.int64()), pa.array(counts, pa.binary())]

    def read(counts):
        return np.frombuffer(counts, f"u{len(counts) // BLOCK_CELLS}").astype(np.int64)

    @frugal
    def count(batches):
        total = np.zeros(shingles.CELLS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held = shingles.unpack(b"".join(batch.column(0).slice(start, 1000).to_pylist()))
                total += np.bincount(shingles.cells(held), minlength=len(total))
        blocks = total.reshape(-1, BLOCK_CELLS)
        yield pa.record_batch(rows(TaskContext.get().partitionId(), range(len(blocks)), blocks), ["part", "block", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK_CELLS, np.int64)
        for counts in group.column("counts"):
            total += read(counts.as_py())
        return pa.table(rows(group.column("part")[0].as_py() // TABLES, [group.column("block")[0].as_py()], [total]), ["part", "block", "counts"])

    parts, tables = sets.rdd.getNumPartitions(), sets.select("shingles").mapInArrow(count, kind)
    while parts > 1:
        tables = tables.groupBy("block", F.floor(F.col("part") / TABLES)).applyInArrow(add, kind)
        parts = -(-parts // TABLES)
    total = np.zeros((shingles.CELLS // BLOCK_CELLS, BLOCK_CELLS), np.int64)
    for row in tables.collect():
        total[row["block"]] = read(row["counts"])
    return np.round(8 * np.log2(1 + total.ravel())).astype(np.uint16)


def signature_rows(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each document and signature; of equal sets in one task only the first has rows."""
    frequency = sets.sparkSession.sparkContext.broadcast(cell_frequencies(sets))

    @frugal
    def sign(batches):
        seen = set()
        for batch in batches:
            marks, ids, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for key, size, whole, packed in zip(*[batch.column(i) for i in range(4)]):
                if whole.as_py() not in seen:
                    seen.add(whole.as_py())
                    marks.append(shingles.signatures(shingles.unpack(packed.as_py()), percent, frequency.value))
                    ids.append(np.full(len(marks[-1]), key.as_py(), np.int64))
                    sizes.append(np.full(len(marks[-1]), size.as_py(), np.int64))
            yield pa.record_batch([pa.array(np.concatenate(marks).view(np.int64)), *[pa.array(np.concatenate(c)) for c in (ids, sizes)]], ["mark", "doc_id", "size"])

    return sets.where("doc_id is not null and n_shingles > 0").select("doc_id", "n_shingles", "set_key", "shingles").mapInArrow(sign, "mark long, doc_id long, size long")


def near(a: str, b: str, percent: int) -> Column:
    """Whether two set sizes are close enough for similar sets."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def common_signatures(a: Column, b: Column, percent: int) -> Column:
    """How many signatures similar sets of ``a`` and ``b`` shingles share at least.

    Take the set whose signatures end first in the order of all shingles.
    What it shares with the other lies among the other's signatures too.  So
    it lacks no more of its signatures there than it may lack shingles.
    """
    overlap = F.ceil(percent * (a + b) / (100 + percent))
    after = F.ceil(percent * F.greatest(a, b) / 100) - shingles.COMMON
    return overlap - F.greatest(after, F.lit(0))


def open_signatures(grouped: DataFrame, percent: int) -> DataFrame:
    """Of signatures that several groups have those that can be the first that two similar documents share.

    ``grouped`` has ``mark``, ``doc_id``, ``size`` and ``group``.  Each
    document's signatures are put in one order, those of few documents first;
    ``left`` counts them from a signature to the document's last.
    """
    several = grouped.groupBy("mark").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("owners")).where("low != high")
    backwards = Window.partitionBy("doc_id", "size").orderBy(F.desc("owners"), F.desc("mark"))
    ranked = grouped.join(several.select("mark", "owners"), "mark").withColumn("left", F.row_number().over(backwards)).drop("owners")
    # No similar set of any size shares fewer than this.
    return ranked.where(F.col("left") >= F.least(F.lit(shingles.COMMON), F.ceil(percent * F.col("size") / 100)))


def meetings(marks: DataFrame, percent: int) -> DataFrame:
    """A row for each open signature that documents ``a`` and ``b`` of two groups share, while enough others can follow.

    The first signature that similar documents share is followed by all the
    others they must share, in both.  So what many documents have, which comes
    last, brings no two of them together unless they have much else in common.
    """
    x, y = marks.alias("x"), marks.alias("y")
    needed = common_signatures(F.col("x.size"), F.col("y.size"), percent)
    left = F.least("x.left", "y.left")
    meet = (F.col("x.mark") == F.col("y.mark")) & (F.col("x.group") < F.col("y.group")) & near("x.size", "y.size", percent) & (left >= needed)
    return x.join(y.hint("merge"), meet).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("y.size").alias("size"), needed.alias("needed"), left.alias("left")
    )


def candidates(marks: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of two groups that may share as many signatures as similar ones do: ``a``, ``b`` and the ``size`` of ``b``."""
    met = meetings(marks, percent).groupBy("a", "b", "size", "needed").agg(F.count("*").alias("shared"), F.min("left").alias("left"))
    return met.where("shared + left - 1 >= needed").select("a", "b", "size")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Of the pairs (``a``, ``b``) of document ids those that are similar.

    ``size`` is the set size of ``b``; ``sets`` has ``doc_id`` and packed ``shingles``.
    """

    @frugal_group
    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_pylist()
        asks = group.column("asks").to_pylist()
        held = [shingles.unpack(s.as_py()) for s in group.column("shingles")]
        partners = [i for i, ask in enumerate(asks) if not ask and len(held[i])]
        found = set()
        if partners:
            tree = PrefixTree([held[i] for i in partners], percent)
            for i, ask in enumerate(asks):
                if ask and len(held[i]):
                    found |= {(ids[i], ids[partners[k]]) for k in tree.similar(held[i])}
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    trees = pairs.groupBy("a").agg(F.ceil(F.sum("size") / TREE_SHINGLES).alias("trees"))
    dealt = pairs.join(trees, "a").select("a", "b", F.pmod(F.xxhash64("b"), "trees").alias("tree"))
    needed = dealt.select("a", "tree", F.col("b").alias("doc_id"), F.lit(False).alias("asks")).union(
        dealt.select("a", "tree", F.col("a").alias("doc_id"), F.lit(True).alias("asks")).distinct()
    )
    return needed.join(sets.hint("merge"), "doc_id").select("a", "tree", "doc_id", "asks", "shingles").groupBy("a", "tree").applyInArrow(compare, "a long, b long")


def similar_groups(documents: DataFrame, text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents by chains of similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach, for every row.  Two documents link when
    ``100 * |x & y| >= percent * |x | y|`` for their sets of ``width``-word
    shingles, words in lower case (A-Z only).  A document with fewer words
    has its whole sequence as its only shingle.  Null, empty and blank texts
    have no shingle and no link.  Rows that share a ``doc_id`` are one
    document with several texts; rows without one have no component.  Other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "similar-groups")
    written = lambda df, name: store(df, f"{folder}/{name}")

    sets = written(shingle_sets(documents, F.col(text), width), "sets")
    rows = written(sets.drop("shingles"), "rows")
    same = Window.partitionBy("mark")
    ends = {"first": F.min(F.struct("doc_id", "size")).over(same), "last": F.max("doc_id").over(same)}
    shared = written(signature_rows(sets, percent).withColumns(ends).where("first.doc_id != last").drop("last"), "shared")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        # The ids are written first, so that Spark knows their size before it decides whether to shuffle all sets.
        ids = written(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), name)
        return similar_pairs(pairs, sets.select("doc_id", "shingles").join(ids, "doc_id", "left_semi"), percent)

    with_first = shared.where((F.col("doc_id") != F.col("first.doc_id")) & near("first.size", "size", percent)).groupBy(F.col("first.doc_id").alias("a"), F.col("first.size").alias("a_size"), F.col("doc_id").alias("b"), "size").count()
    to_first = written(with_first.where(F.col("count") >= common_signatures(F.col("a_size"), F.col("size"), percent)).select("a", "b", "size"), "to_first")
    links = written(compared(to_first, "first_ids"), "links")

    by_document = shared.groupBy("doc_id", "size").agg(F.collect_list("mark").alias("marks"))
    with_group = by_document.join(components(links).withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
    grouped = with_group.select(F.explode("marks").alias("mark"), "doc_id", "size", F.coalesce("component", "doc_id").alias("group"))
    across = candidates(written(open_signatures(grouped, percent), "open"), percent).join(to_first, ["a", "b"], "left_anti")
    more = written(compared(written(across, "across"), "across_ids"), "more")
    # What follows needs no shingles, and these tables are the largest.
    for name in ("sets", "shared", "open"):
        discard(spark, f"{folder}/{name}")

    keys = rows.where("set_key is not null and doc_id is not null").select("doc_id", "set_key").distinct()
    equal = keys.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    of_doc = keys.join(equal, "set_key").select("doc_id", "first")
    found = links.union(more)
    ends = found.join(of_doc.toDF("a", "x"), "a").join(of_doc.toDF("b", "y"), "b").select("x", "y")
    several = of_doc.groupBy("doc_id").agg(F.collect_set("first").alias("all")).where(F.size("all") > 1)
    ends = ends.union(several.select(F.array_min("all").alias("x"), F.explode("all").alias("y")))
    groups = equal.join(components(ends, "x", "y"), F.col("node") == F.col("first"), "left").select("set_key", F.coalesce("component", "first").alias("component"))
    return rows.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
