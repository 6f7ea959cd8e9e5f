"""Packing documents into training sequences of a fixed length.

Pieces of documents are dealt to groups, and each group is packed by
best-fit decreasing.  Dual-feasible functions give a lower bound for the
number of sequences that a group needs.  A group that meets its bound is
certified: no packing of it is better.  The others exchange their pieces and
are packed again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gudang.llm.memory import frugal
from gudang.llm.tokens import BatchTokenizer, slices
from gudang.session import store, work_folder

LENGTH = 4096
END_ID = 1
# About how many pieces are packed together.
GROUP_PIECES = 50_000
# How often groups with a gap exchange pieces.
EXCHANGES = 2

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, text: str = "text", length: int = LENGTH, position: str | None = None) -> DataFrame:
    """Encode every text, add the end id and cut what is longer than a sequence.

    ``tokenizer`` is a file that every executor can read.  A null text has
    only the end id.  Pieces keep the column ``position``, if one is named.
    """
    extra = [position] if position else []

    @frugal
    def encode(batches):
        model = BatchTokenizer(tokenizer)
        for whole in batches:
            for batch in slices(whole, 1):
                ids, ends = model.encode(batch.column(1))
                rows = []
                for i, key in enumerate(batch.column(0).to_pylist()):
                    own = np.append(ids[ends[i] : ends[i + 1]], np.uint32(END_ID)).astype("<u4")
                    for k, start in enumerate(range(0, len(own), length)):
                        piece = own[start : start + length]
                        rows.append((key, k, start, len(piece), zlib.crc32(piece.tobytes())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if extra:
                    pieces = -(-(np.diff(ends) + 1) // length)
                    columns.append(batch.column(2).take(pa.array(np.repeat(np.arange(batch.num_rows), pieces))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", *extra])

    own = documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text"), *[F.col(c).cast("double") for c in extra])
    return own.mapInArrow(encode, ", ".join([PIECE, *[f"{c} double" for c in extra]]))


def lower_bound(lengths: np.ndarray, capacity: int = LENGTH) -> int:
    """The least number of sequences that any packing of these lengths needs.

    Takes the best of two families of dual-feasible functions: one rounds
    large pieces up and small ones down to nothing, one rounds to fractions.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    x = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * x)
    best = -(-int(total[-1]) // capacity)
    small = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - small]
    middle = total[capacity - small] - total[small - 1]
    if len(small):
        best = max(best, int(np.max(large + -(-middle // capacity))))
    for k in range(1, 30):
        exact = x * (k + 1) % capacity == 0
        value = np.where(exact, x * k, (x * (k + 1) // capacity) * capacity)  # times k
        best = max(best, -(-int((value * counts).sum()) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the bin and the offset of each length, and the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room for r more
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, used
            used += 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - need
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins, offsets, used


def pack(pieces: DataFrame, length: int = LENGTH, exchanges: int = EXCHANGES, position: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than a sequence.

    Sequences are filled without gaps from offset 0.  Every row is placed
    once; repeated rows are placed like others.

    ``position`` names a column of times from 0 to 1, spread about evenly.
    Pieces of a range of times are then packed together, and sequences are
    numbered by time: by range, and within it by the mean of their pieces.
    """
    spark = pieces.sparkSession
    folder = work_folder(spark, "packing")
    kept = [f"{name} {kind}" for name, kind in pieces.dtypes]

    def fill(group: pa.Table) -> pa.Table:
        sizes = group.column("length").to_numpy()
        bins, offsets, used = best_fit(sizes, length)
        gap = used - lower_bound(sizes, length)
        first = group.column("group")[0].as_py() << 32
        if position:
            mean = np.bincount(bins, group.column(position).to_numpy()) / np.bincount(bins)
            bins = np.argsort(np.argsort(mean, kind="stable"))[bins]
        out = group.drop_columns(["group"])
        for name, values in (("sequence_id", bins + first), ("offset", offsets), ("gap", np.full(len(bins), gap))):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    rest, done, next_group = store(pieces, f"{folder}/pieces"), [], 0
    ranges = 0
    for turn in range(exchanges + 1):
        groups = -(-rest.count() // GROUP_PIECES)
        if not groups:
            break
        if position:
            # Every other turn moves the ranges by half, so that neighbours exchange pieces.
            ranges, moved = ranges or groups, turn % 2
            groups = ranges
            deal = (2 * F.floor(F.col(position) * ranges + moved / 2) + 1 - moved) * (exchanges + 1) + turn
        else:
            deal = F.pmod(F.xxhash64(F.lit(turn), *pieces.columns), F.lit(groups)) + next_group
        packed = rest.withColumn("group", deal).groupBy("group").applyInArrow(fill, ", ".join([*kept, "sequence_id long", "offset long", "gap long"]))
        packed = store(packed, f"{folder}/packed{turn}")
        next_group += groups
        last = turn == exchanges or groups == 1
        done.append(packed if last else packed.where("gap = 0"))
        if last:
            break
        rest = packed.where("gap > 0").select(*pieces.columns)
    if not done:
        return rest.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("gap")
