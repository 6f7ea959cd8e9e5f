"""Short codes for vectors: each part of a vector is named by the nearest entry of a learnt codebook.

Codebooks are learnt by Lloyd's rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts.  Parts are members of an
owner, a partition that a part's position, entry and salt name.  Owners sum up
the members that they have, so an update moves no part.  After an update every
owner assigns its members anew; those that stay near their entry stay in the
partition, and only parts that change their entry go to another owner.  The
salt spreads a popular entry over all owners.

All arithmetic is on integers, so results don't depend on the order or the
partitioning of the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gudang.session import checkpoint_root

POSITIONS = 4
ENTRIES = 256
ROUNDS = 4
# Components are counted in steps of one in so many.
SCALE = 1024
# Components beyond this many steps count as if they were there; sums of squares then fit in 64 bits.
LARGEST = 1 << 26
# About how many parts an owner has, and how many are compared with a codebook at once.
OWNED = 1 << 18
TOGETHER = 1 << 14


def is_complete(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def whole_parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors (one in each row) as whole numbers, cut into parts: row x position x component.

    Zeros fill the last part where the length isn't a multiple of the positions.
    """
    steps = np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int32)
    width = -(-vectors.shape[1] // POSITIONS)
    filled = np.zeros((len(steps), POSITIONS * width), np.int32)
    filled[:, : steps.shape[1]] = steps
    return filled.reshape(len(steps), POSITIONS, width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of several) and its squared distance."""
    found, distances = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    most = max(int(np.abs(parts, dtype=np.int64).max(initial=0)), int(np.abs(entries).max(initial=0)), 1)
    # Floating point is faster, and exact as long as no sum needs more than its 53 bits.
    kind = np.float64 if 4 * most * most * parts.shape[1] < 1 << 53 else np.int64
    c = entries.astype(kind)
    squares = (c * c).sum(1)
    for i in range(0, len(parts), TOGETHER):
        x = parts[i : i + TOGETHER].astype(kind)
        apart = squares - 2 * (x @ c.T)
        at = apart.argmin(1)
        found[i : i + TOGETHER] = at
        distances[i : i + TOGETHER] = apart[np.arange(len(x)), at] + (x * x).sum(1)
    return found, distances


def _dealt(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray, owners: int):
    """Parts as one block for each owner."""
    owner = ((position.astype(np.int64) * ENTRIES + entry) * 7919 + salt) % owners
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    if parts.size and np.abs(parts).max() < 1 << 15:
        parts = parts.astype(np.int16)
    for at in np.split(order, cuts) if len(order) else []:
        yield int(owner[at[0]]), (position[at].astype(np.uint8), entry[at].astype(np.uint8), salt[at], parts[at])


def _assigned(position: np.ndarray, parts: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    entry = np.zeros(len(parts), np.int64)
    for p in range(POSITIONS):
        here = position == p
        entry[here] = nearest(parts[here], codebooks[p])[0]
    return entry


def _own(key: int) -> int:
    """The partition of an owner; one function for all rounds, by which Spark sees that members are in place."""
    return key


def first_codebooks(vectors: DataFrame, vector: str, key: str) -> np.ndarray:
    """The parts of the vectors with the smallest keys: position x entry x component."""
    own = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(is_complete(F.col("vector")))
    rows = own.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    rows = [r["vector"] for r in rows if len(r["vector"]) == len(rows[0]["vector"])]
    return whole_parts(np.array(rows)).transpose(1, 0, 2).astype(np.int64) if rows else np.zeros((POSITIONS, 0, 0), np.int64)


def _batches(batches, column: int, length: int):
    """Batches without vectors of another length, and the parts of the rest."""
    for batch in batches:
        sizes = np.diff(batch.column(column).offsets.to_numpy())
        kept = batch.filter(pa.array(-(-sizes // POSITIONS) == length))
        if kept.num_rows:
            sizes = np.diff(kept.column(column).offsets.to_numpy())
            values, most = kept.column(column).flatten().to_numpy(zero_copy_only=False), int(sizes.max())
            if (sizes != most).any():
                filled = np.zeros((len(sizes), most))
                filled[np.arange(most) < sizes[:, None]] = values
                values = filled
            yield kept, whole_parts(values.reshape(len(sizes), most))


def learn_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position x entry x component) learnt from all complete vectors.

    They begin as the parts of the vectors with the smallest keys.  Vectors
    that are null, empty, or hold a null or a number that isn't finite are
    left out, and so are those whose parts are longer or shorter than the
    first one's.  Repeated rows count each time.  An entry without parts
    stays as it is.  Without any vector the codebooks are empty.  Other
    columns are ignored.

    Only the codebooks come to the Spark driver.  Each round is checkpointed,
    so a lost executor costs one round at most.
    """
    sc = vectors.sparkSession.sparkContext
    checkpoint_root(vectors.sparkSession)
    codebooks = first_codebooks(vectors, vector, key)
    if not codebooks.size:
        return codebooks
    width = codebooks.shape[2]
    owners = max(sc.defaultParallelism, -(-POSITIONS * vectors.count() // OWNED))
    first = codebooks

    def begin(batches):
        salt = TaskContext.get().partitionId()
        for _, parts in _batches(batches, 0, width):
            position = np.tile(np.arange(POSITIONS), len(parts))
            salts = np.repeat(np.arange(salt, salt + len(parts)), POSITIONS)
            salt += len(parts)
            flat = parts.reshape(-1, width)
            for owner, block in _dealt(position, _assigned(position, flat, first), salts, flat, owners):
                columns = [owner, *(x.tobytes() for x in block), block[3].dtype.str]
                yield pa.record_batch([pa.array([c]) for c in columns], ["owner", "position", "entry", "salt", "parts", "kind"])

    def read(row):
        parts = np.frombuffer(row["parts"], row["kind"]).reshape(-1, width)
        return row["owner"], (np.frombuffer(row["position"], np.uint8), np.frombuffer(row["entry"], np.uint8), np.frombuffer(row["salt"], np.int64), parts)

    def sums(blocks):
        """The sum of all members of each entry, with their number as the last component."""
        total = np.zeros((POSITIONS * ENTRIES, width + 1), np.int64)
        for _, (position, entry, _, parts) in blocks:
            at = position.astype(np.int64) * ENTRIES + entry
            order = np.argsort(at, kind="stable")
            starts = np.flatnonzero(np.diff(at[order], prepend=-1))
            total[at[order][starts], :width] += np.add.reduceat(parts[order], starts, axis=0, dtype=np.int64)
            total[:, width] += np.bincount(at, minlength=len(total))
        yield total

    own = vectors.select(F.col(vector).alias("vector")).where(is_complete(F.col("vector")))
    blocks = own.mapInArrow(begin, "owner long, position binary, entry binary, salt binary, parts binary, kind string")
    members = blocks.rdd.map(read).partitionBy(owners, _own)
    kept = None
    for i in range(rounds):
        total = members.mapPartitions(sums).treeReduce(np.add).reshape(POSITIONS, ENTRIES, width + 1)[:, : codebooks.shape[1]]
        size = total[:, :, width:]
        codebooks = np.where(size > 0, total[:, :, :width] // np.maximum(size, 1), codebooks)
        if kept is not None:
            kept.unpersist()
        if i + 1 < rounds:
            shared = sc.broadcast(codebooks)

            def assign(blocks, shared=shared):
                """Members with whether they stay; a member that moves comes with its new entry."""
                for owner, (position, entry, salt, parts) in blocks:
                    now = _assigned(position, parts, shared.value)
                    stay = now == entry
                    if stay.any():
                        yield True, owner, (position[stay], entry[stay], salt[stay], parts[stay])
                    for to, block in _dealt(position[~stay], now[~stay], salt[~stay], parts[~stay], owners):
                        yield False, to, block

            kept = members.mapPartitions(assign, preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
            kept.checkpoint()
            stay = kept.mapPartitions(lambda rows: ((owner, block) for stays, owner, block in rows if stays), preservesPartitioning=True)
            move = kept.mapPartitions(lambda rows: ((owner, block) for stays, owner, block in rows if not stays))
            members = stay.union(move.partitionBy(owners, _own))
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding", columns: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Every complete vector's named columns, its ``code`` and ``error``.

    ``code`` has two hex digits for each part, the place of its nearest entry;
    ``error`` sums the squared distances of all parts, in steps of 1/1024.
    Vectors that ``learn_codebooks`` leaves out have no row.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def name(batches):
        books = shared.value
        for batch, parts in _batches(batches, 1, books.shape[2]):
            found = [nearest(parts[:, p], books[p]) for p in range(POSITIONS)] if books.size else []
            if found:
                digits = np.stack([at for at, _ in found], 1).astype(np.uint8).tobytes().hex()
                step = 2 * POSITIONS
                codes = [digits[i : i + step] for i in range(0, len(digits), step)]
                yield pa.record_batch([batch.column(0), pa.array(codes), pa.array(sum(d for _, d in found))], ["own", "code", "error"])

    own = vectors.select(F.struct(*columns).alias("own"), F.col(vector).alias("vector")).where(is_complete(F.col("vector")))
    coded = own.mapInArrow(name, f"own {own.schema['own'].dataType.simpleString()}, code string, error long")
    return coded.select("own.*", "code", "error")


def digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
