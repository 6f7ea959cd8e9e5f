"""A bigram language model with deleted interpolation, learnt from and applied to a corpus.

The probability of a token mixes three estimates: how often it followed the
token before it, how often it occurs at all, and an equal share for every
type.  The weights of the mixture depend on how frequent the context is.
They are learnt by expectation-maximisation on a part of the training
documents, with counts of the rest.

Texts are handled in chunks of documents.  A chunk asks once for each
distinct token and pair that it has; the count of each is summed over all
chunks and sent back.  Frequent words thus cost no more than rare ones, and
no task sees all occurrences of a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.llm.memory import frugal, frugal_group, frugal_pair
from gudang.llm.shingles import mix
from gudang.llm.text import crc32_remainder, lower_ascii, word_hashes
from gudang.session import store, work_folder

FOLDS = 5
HELD_OUT = 1
# Tokens of a chunk, about; a longer document is a chunk of its own.
CHUNK_TOKENS = 3 << 18
# Distinct tokens and pairs that one task sums up, about.
BUCKET_KEYS = 1 << 20
# Chunks that a task decodes together; each takes several megabytes.
CHUNKS_TOGETHER = 4
# Steps of expectation-maximisation.
STEPS = 50

END, START = 2, 4  # in place of word hashes; all keys of single tokens are even, those of pairs odd
TRAIN, TUNE, SKIP = 0, 1, 2  # parts of the corpus: counted, counted but set aside for the weights, not counted

_CHUNK = "chunk long, part int, docs array<long>, held array<boolean>, ends array<int>, types array<long>, tokens array<int>"


def _chunks(documents: DataFrame) -> DataFrame:
    """Chunks of documents of one part: their distinct tokens, and each document's tokens as places among these."""

    @frugal
    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list] = {TRAIN: [], TUNE: [], SKIP: []}
        sizes = dict.fromkeys(waiting, 0)

        def close(part):
            nonlocal number
            docs, texts = zip(*waiting[part])
            waiting[part], sizes[part] = [], 0
            ends = np.cumsum([len(t) + 1 for t in texts])
            flat = np.concatenate([np.append(t & ~np.uint64(1), np.uint64(END)) for t in texts])
            types, tokens = np.unique(flat, return_inverse=True)
            number += 1
            lists = [pa.array([v], pa.list_(t)) for v, t in ((docs, pa.int64()), ([part == SKIP] * len(docs), pa.bool_()), (ends, pa.int32()), (types.view(np.int64), pa.int64()), (tokens, pa.int32()))]
            return pa.record_batch([pa.array([number]), pa.array([part], pa.int32()), *lists], ["chunk", "part", "docs", "held", "ends", "types", "tokens"])

        for batch in batches:
            hashes = batch.column(2)
            values, ends = hashes.values.to_numpy().view(np.uint64), hashes.offsets.to_numpy()
            for i, (key, part) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                waiting[part].append((key, values[ends[i] : ends[i + 1]].copy()))
                sizes[part] += ends[i + 1] - ends[i] + 1
                if sizes[part] >= CHUNK_TOKENS:
                    yield close(part)
        for part in waiting:
            if waiting[part]:
                yield close(part)

    fold = crc32_remainder(F.col("doc_id"), FOLDS * FOLDS)
    part = F.when(fold % FOLDS == HELD_OUT, SKIP).when(F.floor(fold / FOLDS) == 0, TUNE).otherwise(TRAIN)
    hashed = documents.select("doc_id", part.alias("part"), word_hashes(lower_ascii(F.col("text"))).alias("words"))
    return hashed.mapInArrow(cut, _CHUNK)


def _pairs(types: np.ndarray, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the key of both."""
    after = types[tokens]
    before = np.append(np.uint64(START), after[:-1])
    before[ends[:-1]] = START
    return before, mix(mix(before) + after) | np.uint64(1)


def _keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct keys in order with their counts; the place of each token's pair, and of its context."""
    types, tokens, ends = row["types"].view(np.uint64), row["tokens"], row["ends"]
    before, pairs = _pairs(types, tokens, ends)
    pair_keys, at, pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)
    keys = np.concatenate([types, [np.uint64(START)], pair_keys])
    counts = np.concatenate([np.bincount(tokens, minlength=len(types)), [len(ends)], pair_counts])
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    contexts = np.append(len(types), tokens[:-1])
    contexts[ends[:-1]] = len(types)
    return keys[order], counts[order], place[len(types) + 1 + at], np.stack([place[contexts], place[tokens]])


def _rows(table: pa.Table | pa.RecordBatch):
    """The rows of a table with its lists as arrays."""
    for i in range(table.num_rows):
        row = {}
        for name in table.schema.names:
            value = table.column(name)[i]
            row[name] = value.values.to_numpy(zero_copy_only=False) if isinstance(value, pa.ListScalar) else value.as_py()
        yield row


def _count(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket the corpus counts of the chunk's keys, in order of the keys.

    ``fit`` leaves out the part set aside for the weights, ``train`` has it.
    Only chunks of that part need ``fit``; others have null.
    A row without a chunk holds each bucket's number of types.
    """
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    @frugal
    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                keys, counts, _, _ = _keys(row)
                ends = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(int)
                if row["part"] == SKIP:
                    counts = np.zeros_like(counts)
                used = np.flatnonzero(np.diff(ends))
                lists = [pa.ListArray.from_arrays(pa.array(np.unique(ends), pa.int32()), pa.array(v, t)) for v, t in ((keys.view(np.int64), pa.int64()), (counts, pa.int32()))]
                yield pa.record_batch(
                    [pa.array(used), pa.array([row["chunk"]] * len(used)), pa.array([row["part"]] * len(used), pa.int32()), *lists], ["bucket", "chunk", "part", "keys", "counts"]
                )

    @frugal_group
    def add(group: pa.Table) -> pa.Table:
        rows = list(_rows(group.combine_chunks()))
        known, at = np.unique(np.concatenate([r["keys"] for r in rows]).view(np.uint64), return_inverse=True)
        ends = np.cumsum([0, *(len(r["keys"]) for r in rows)])
        fit, train = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        for r, start, end in zip(rows, ends[:-1], ends[1:]):
            # A chunk has each key once.
            train[at[start:end]] += r["counts"]
            if r["part"] == TRAIN:
                fit[at[start:end]] += r["counts"]
        single = (known % 2 == 0) & (known != START)
        fits, trains = ([np.array([np.count_nonzero(c[single]), c[single].sum()])] for c in (fit, train))
        fits = [fit[at[start:end]] if r["part"] == TUNE else None for r, start, end in zip(rows, ends[:-1], ends[1:])] + fits
        trains = [train[at[start:end]] for start, end in zip(ends[:-1], ends[1:])] + trains
        columns = [[r[c] for r in rows] + [None] for c in ("chunk", "part")] + [[rows[0]["bucket"]] * (len(rows) + 1), fits, trains]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "part", "bucket", "fit", "train"])

    asked = chunks.mapInArrow(ask, "bucket long, chunk long, part int, keys array<long>, counts array<int>")
    return asked.groupBy("bucket").applyInArrow(add, "chunk long, part int, bucket long, fit array<long>, train array<long>")


def _estimates(row: dict, answers: pa.Table, counts: str, types: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's three estimates (one row each), its context's bucket, and its count."""
    order = np.argsort(answers.column("bucket").to_numpy())
    lists = [r[counts] for r in _rows(answers.select([counts]))]
    known = np.concatenate([lists[i] for i in order])
    _, _, pairs, (contexts, tokens) = _keys(row)
    context, single = known[contexts], known[tokens]
    parts = np.stack([known[pairs] / np.maximum(context, 1), single / max(total, 1), np.full(len(single), 1 / (types + 1))])
    return parts, np.log2(context + 1).astype(int), single


def learn_weights(cells: list[tuple], steps: int = STEPS) -> np.ndarray:
    """Mixture weights for each context bucket (64 x 3) from (bucket, pair, single, equal, tokens) rows.

    Expectation-maximisation: each step shares every token among the
    estimates by how much of its probability they explain.  One token for
    each estimate is added, so none is ever impossible.
    """
    weights = np.full((64, 3), 1 / 3)
    if cells:
        bucket, *parts, n = (np.array(c) for c in zip(*cells))
        parts = np.stack(parts, 1).astype(float)
        for _ in range(steps):
            share = weights[bucket] * parts
            share *= (n / share.sum(1))[:, None]
            sums = np.ones((64, 3))
            np.add.at(sums, bucket, share)
            weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Learn from the corpus and score all of it.

    Returns for every row ``doc_id``, ``held_out`` (not learnt from),
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed single counts) and
    ``score`` (log10 probability by the model).  Tokens are words in lower
    case (A-Z only) and one end for each text; a null text has only its end.
    Types are told apart by 63 bits of a hash.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "language-model")
    own = documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    chunks = store(_chunks(own), f"{folder}/chunks", group_rows=CHUNKS_TOGETHER)
    tokens = chunks.agg(F.sum(F.size("tokens"))).first()[0] or 0
    buckets = 1 + tokens // BUCKET_KEYS
    counts = store(_count(chunks, buckets), f"{folder}/counts", batch_rows=4, group_rows=CHUNKS_TOGETHER * buckets)
    totals = counts.where("chunk is null").agg(*[F.sum(F.col(c)[i]) for c in ("fit", "train") for i in (0, 1)]).first()
    fit_types, fit_total, types, total = (int(x or 0) for x in totals)

    @frugal_pair
    def tune(left: pa.Table, right: pa.Table) -> pa.Table:
        """How many tokens have which estimates, in steps of a quarter of a power of two."""
        (row,) = _rows(left.combine_chunks())
        parts, bucket, _ = _estimates(row, right.combine_chunks(), "fit", fit_types, fit_total)
        with np.errstate(divide="ignore"):
            steps = np.where(parts[:2] > 0, np.round(4 * np.log2(parts[:2])), 1).astype(int)
        cells, n = np.unique(np.stack([bucket, *steps]), axis=1, return_counts=True)
        return pa.table([*cells, n], ["bucket", "pair", "single", "n"])

    @frugal_pair
    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        (row,) = _rows(left.combine_chunks())
        parts, bucket, known = _estimates(row, right.combine_chunks(), "train", types, total)
        starts = np.append(0, row["ends"][:-1])
        add = lambda x: np.add.reduceat(x, starts)
        base = np.log10((known + 0.5) / (total + 0.5 * (types + 1)))
        score = np.log10((weights[bucket].T * parts).sum(0))
        docs = left.column("docs").combine_chunks().flatten()  # may hold nulls
        columns = [docs, row["held"], np.diff(np.append(starts, row["ends"][-1])), add((known > 0).astype(np.int64)), np.full(len(starts), total), add(base), add(score)]
        return pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    set_aside = chunks.where(F.col("part") == TUNE).groupBy("chunk").cogroup(counts.where(F.col("part") == TUNE).groupBy("chunk"))
    found = set_aside.applyInArrow(tune, "bucket long, pair long, single long, n long").groupBy("bucket", "pair", "single").agg(F.sum("n")).collect()
    size = lambda step: 2 ** (step / 4) if step < 1 else 0.0
    weights = learn_weights([(b, size(p), size(s), 1 / (fit_types + 1), n) for b, p, s, n in found])
    return chunks.groupBy("chunk").cogroup(counts.where("chunk is not null").groupBy("chunk")).applyInArrow(
        apply, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
