"""Flat token files: ids one after another, a separator after every document, no index.

The number of tokens of each document comes from the places of the
separators.  Files are searched in blocks of a fixed size, each by itself; a
running sum and maximum over the blocks of a file then join documents that
cross from one block to the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gudang.llm.files import new_file, open_folder
from gudang.llm.tokens import BatchTokenizer, slices

# Ids that one task searches at once.
BLOCK_IDS = 8 << 20


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, separator: int, text: str = "text") -> DataFrame:
    """Write all texts as 16-bit ids; returns ``file``, ``place`` and ``doc_id`` once the result is used.

    ``place`` counts a file's documents from 0.  Strings that look like the
    tokenizer's special tokens are ordinary text here, so the separator can't
    occur within a document.  A null text has no ids.
    """

    def write(batches):
        task = TaskContext.get()
        name, place = f"tokens-{task.partitionId():06d}.bin", 0
        model = BatchTokenizer(tokenizer, special=False)
        found = []
        with new_file(folder, name, task.taskAttemptId()) as out:
            for batch in (small for whole in batches for small in slices(whole, 1)):
                ids, ends = model.encode(batch.column(1))
                if len(ids) and ids.max() >= 1 << 16:
                    raise ValueError("the tokenizer has ids over 16 bits")
                out.write(np.insert(ids.astype("<u2"), ends[1:], separator).tobytes())
                found.append((batch.column(0), place))
                place += batch.num_rows
        for keys, first in found:
            yield pa.record_batch([pa.array([name] * len(keys)), pa.array(np.arange(first, first + len(keys))), keys], ["file", "place", "doc_id"])

    return documents.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).mapInArrow(write, "file string, place long, doc_id long")


def count_tokens(files: DataFrame, folder: str, separator: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``file``, ``place`` and ``n_tokens`` of every document in the files named in the column ``file``.

    The separator doesn't count.  Ids after a file's last separator are one
    more document.  An empty file has none.
    """

    def blocks(batches):
        system, path = open_folder(folder)
        for batch in batches:
            names = batch.column(0).to_pylist()
            sizes = [i.size // 2 for i in system.get_file_info([f"{path}/{n}" for n in names])]
            rows = [(n, start, start + block_ids >= size) for n, size in zip(names, sizes) for start in range(0, size, block_ids)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int64(), pa.bool_()))], ["file", "start", "last"])

    def search(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as f:
                    ids = np.frombuffer(f.read_at(2 * block_ids, 2 * row["start"]), "<u2")
                ends = np.flatnonzero(ids == separator)
                if row["last"] and ids[-1] != separator:
                    ends = np.append(ends, len(ids))
                yield pa.record_batch([pa.array([row["file"]]), pa.array([row["start"]]), pa.array([ends + row["start"]], pa.list_(pa.int64()))], ["file", "start", "ends"])

    cut = files.select("file").distinct().mapInArrow(blocks, "file string, start long, last boolean")
    found = cut.repartition("file", "start").mapInArrow(search, "file string, start long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    edges = found.select("file", "start", F.size("ends").alias("n"), F.array_max("ends").alias("end"))
    edges = edges.select("file", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"), F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("before"))
    counts = F.zip_with("ends", F.concat(F.array("before"), F.slice("ends", F.lit(1), F.greatest(F.size("ends") - 1, F.lit(0)))), lambda end, before: end - before - 1)
    joined = found.join(edges, ["file", "start"]).where(F.size("ends") > 0)
    return joined.select("file", "first", F.posexplode(counts).alias("i", "n_tokens")).select("file", (F.col("first") + F.col("i")).alias("place"), "n_tokens")
