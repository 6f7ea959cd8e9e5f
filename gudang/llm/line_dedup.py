"""Removing passages that an earlier document has too, wherever they stand in a line.

A passage repeats when every window of ``min_words`` words in it stands in an
earlier document.  Comparing all windows would move several times the text, so
they are first gathered in runs: neighbours with the same key, the smallest
hash of a few words inside the window.  Equal windows have equal keys.  Keys
of only one document are dropped, and runs that are equal as a whole are
settled by the first document that has them.  Single windows are compared only
where different runs have the same key.  No step compares documents in pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.llm.shingles import mix
from gudang.llm.text import SPACES
from gudang.llm.tokens import slices
from gudang.session import work_folder

# Words of a repeated passage that is deleted, at least.
MIN_WORDS = 50
# Bytes of text hashed at once; the arrays for it take some 100 times as much.
SLICE_BYTES = 1_000_000

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SOLID = ~np.isin(np.arange(256), list(SPACES.encode()))
_NEWLINE = 10


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the factor and of its inverse, modulo 2^64."""
    steps = (np.full(size, f, np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(s)]) for s in steps)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:-rest], x[rest:]) if rest else x


class Words:
    """The words of several texts, with a hash for any run of them.

    Line breaks between words count, other white space doesn't.  ``first``
    has the place of each text's first word, and the number of words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        self.bounds = ends - ends[0]
        solid, size = _SOLID[self.data], len(self.data)
        before, after = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        before[1:], after[: max(size - 1, 0)] = solid, solid[1:]
        before[self.bounds] = False
        after[self.bounds - 1] = False
        self.starts = np.flatnonzero(solid & ~before[:size])
        self.ends = np.flatnonzero(solid & ~after[:size]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

        self.powers, self.inverse = _powers(1 << max(20, size.bit_length()))
        sums = _sums(_BYTES[self.data] * self.powers[:size])
        words = mix((sums[self.ends] - sums[self.starts]) * self.inverse[self.starts])
        lines = np.cumsum(self.data == _NEWLINE)[self.starts]
        self.breaks = mix(np.diff(lines, prepend=lines[:1]).astype(np.uint64))
        self.sums = _sums((words + self.breaks) * self.powers[: len(words)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words from each start to its end, without the line breaks before them."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] - self.breaks[start])

    def runs(self, min_words: int) -> tuple[np.ndarray, ...]:
        """Text, first word in the text, number of windows, key and hash of each run of windows."""
        part, n = max(1, min_words // 4), len(self.starts)
        if n < min_words:
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
        at = np.arange(n - part + 1)
        keys = smallest(self.hashes(at, at + part), min_words - part + 1)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        places = np.flatnonzero(text[: n - min_words + 1] == text[min_words - 1 :])
        keys, own = keys[places], text[places]
        new = np.ones(len(places), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])
        heads = np.flatnonzero(new)
        counts, start, own = np.diff(heads, append=len(places)), places[heads], own[heads]
        return own, start - self.first[own], counts, keys[heads], self.hashes(start, start + counts - 1 + min_words)


def without(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> tuple[bytes, list[int]]:
    """A text without the words that are ``gone``, and the places of lines that go as a whole."""
    breaks = np.flatnonzero(data == _NEWLINE)
    line = np.searchsorted(breaks, starts)
    head = lambda k: int(breaks[k - 1]) + 1 if k else 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, lines, at = [], [], 0
    for i, j in zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()):
        left = i > 0 and line[i - 1] == line[i]
        right = j + 1 < len(starts) and line[j + 1] == line[j]
        lines += range(int(line[i]) + left, int(line[j]) + 1 - right)
        start = int(starts[i]) if left else head(line[i])
        if right:
            end = int(starts[j + 1])
        elif left:
            end = int(ends[j])
        elif line[j] < len(breaks):
            end = int(breaks[line[j]]) + 1
        else:
            start, end = max(at, start - 1, 0), len(data)
        kept.append(data[at:start].tobytes())
        if left and right and line[i] != line[j]:
            kept.append(b"\n")
        at = end
    return b"".join([*kept, data[at:].tobytes()]), lines


def remove_repeated_passages(documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``removed`` (places of lines deleted as a whole, from 0) and the ``text`` that is left.

    Every passage of ``min_words`` words or more that an earlier document has
    too is deleted, each time it occurs.  Earlier means a smaller ``doc_id``.
    Passages are equal when their words and line breaks are.  Null texts count
    as empty.  Rows without an id, and rows that share one, are not compared
    with each other; every row is returned.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "passages")
    written = lambda df, name: (df.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    # A place is the first word and the number of windows from there, in one number.
    unpacked = lambda places: (places >> 32, places & 0xFFFFFFFF)

    def find_runs(batches):
        for batch in (part for whole in batches for part in slices(whole, 2, SLICE_BYTES)):
            own, start, count, key, span = Words(batch.column(2)).runs(min_words)
            ids = batch.select([0, 1]).take(pa.array(own))
            yield pa.record_batch([*ids.columns, pa.array(start << 32 | count), pa.array(key.view(np.int64)), pa.array(span.view(np.int64))], ["doc_id", "mark", "place", "key", "span"])

    def find_windows(batches):
        for batch in (part for whole in batches for part in slices(whole, 2, SLICE_BYTES)):
            batch = batch.filter(pc.is_valid(batch.column(3)))
            if not batch.num_rows:
                continue
            words = Words(batch.column(2))
            own = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(3)).to_numpy())
            start, count = unpacked(batch.column(3).flatten().to_numpy())
            own = np.repeat(own, count)
            start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = start + words.first[own]
            ids = batch.select([0, 1]).take(pa.array(own))
            yield pa.record_batch([*ids.columns, pa.array(start << 32 | 1), pa.array(words.hashes(at, at + min_words).view(np.int64))], ["doc_id", "mark", "place", "window"])

    def delete(batches):
        for batch in (part for whole in batches for part in slices(whole, 2, SLICE_BYTES)):
            texts, places = batch.column(2), batch.column(3)
            removed: list[list[int]] = [[] for _ in range(batch.num_rows)]
            n_lines = pc.add(pc.count_substring(texts, "\n"), 1).cast(pa.int32())
            touched = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False))
            if len(touched):
                words, left = Words(texts.take(pa.array(touched))), texts.to_pylist()
                for k, i in enumerate(touched.tolist()):
                    a, b = words.first[k], words.first[k + 1]
                    start, count = unpacked(places[i].values.to_numpy())
                    change = np.zeros(b - a + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count - 1 + min_words, -1)
                    low, high = words.bounds[k], words.bounds[k + 1]
                    rest, removed[i] = without(words.data[low:high], words.starts[a:b] - low, words.ends[a:b] - low, np.cumsum(change)[:-1] > 0)
                    left[i] = rest.decode()
                texts = pa.array(left, pa.string())
            yield pa.record_batch([batch.column(0), n_lines, pa.array(removed, pa.list_(pa.int32())), texts], ["doc_id", "n_lines", "removed", "text"])

    own = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(text), F.lit("")).alias("text")).select("doc_id", F.xxhash64("text").alias("mark"), "text")
    runs = written(own.where("doc_id is not null").mapInArrow(find_runs, "doc_id long, mark long, place long, key long, span long"), "runs")
    keys = runs.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("key")
    shared = written(runs.join(keys, "key"), "shared")

    spans = shared.groupBy("key", "span").agg(F.min("doc_id").alias("first"))
    several = spans.groupBy("key").count().where("count > 1").select("key")
    settled = shared.join(spans, ["key", "span"])
    unsettled = settled.where("doc_id = first").join(several, "key", "left_semi")

    # Texts are joined in the same way both times, so that Spark moves them only once.
    by_document = lambda places: own.join(places.groupBy("doc_id", "mark").agg(F.collect_list("place").alias("places")), ["doc_id", "mark"], "left").select("doc_id", "mark", "text", "places")
    windows = by_document(unsettled).mapInArrow(find_windows, "doc_id long, mark long, place long, window long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    repeated = settled.where("doc_id > first").select("doc_id", "mark", "place").union(windows.join(earliest, "window").where("doc_id > first").select("doc_id", "mark", "place"))
    return by_document(repeated).mapInArrow(delete, "doc_id long, n_lines int, removed array<int>, text string")
