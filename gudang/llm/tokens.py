"""Token ids of texts, from a tokenizer file, inside a task."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About how many bytes of text are looked at together.
SLICE_BYTES = 16 << 20
# Stands between runs that are encoded together; a token of its own.
MARK = "~"
TOGETHER = 100


class BatchTokenizer:
    """Encodes many texts at once with a tokenizer whose tokens never cross a space or newline.

    Nor may a token hold a letter and a punctuation mark behind it.  Each
    distinct run between such borders is encoded once for a batch, which gives
    the ids that the tokenizer gives for the whole text.  Many runs are passed
    to the tokenizer as one text, since each text has a cost of its own.
    """

    def __init__(self, path: str, special: bool = True):
        """Without ``special``, strings that name special tokens are ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        own, upper, lower = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in (MARK, "A", "a"))
        (self.mark,), self.ignores_case = own, upper == lower

    def _encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs one after another, and how many each run has."""
        marked = pc.match_substring(runs, MARK).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(marked), "", runs).to_pylist()
        texts = [f" {MARK} ".join([*plain[i : i + TOGETHER], ""]) for i in range(0, len(plain), TOGETHER)]
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *[np.array(e.ids, np.uint32) for e in coded]])
        ends = np.flatnonzero(ids == self.mark)
        lengths = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        # Runs that hold the mark themselves are encoded one by one.
        own = np.flatnonzero(marked)
        if len(own):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(runs.take(pa.array(own)).to_pylist(), add_special_tokens=False)]
            sizes = np.array([len(x) for x in found])
            places = (np.cumsum(lengths) - lengths)[own]
            ids = np.insert(ids, np.repeat(places, sizes), np.concatenate(found).astype(np.uint32))
            lengths[own] = sizes
        return ids, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text begins (and the last ends)."""
        runs = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = runs.flatten().dictionary_encode()
        words = distinct.dictionary
        if self.ignores_case:  # but for the names of special tokens
            words = pc.if_else(pc.match_substring(words, "<"), words, pc.ascii_lower(words))
        # Words with and without a comma behind them are one part.
        parts = pc.split_pattern(pc.replace_substring_regex(words, "([A-Za-z])([.,;:!?)])", r"\1 \2"), " ")
        coded = parts.flatten().dictionary_encode()
        ids, ends = _chosen(*self._encode_runs(coded.dictionary), coded.indices.to_numpy())
        ids, ends = _chosen(ids, np.diff(ends[_list_ends(parts)]), distinct.indices.to_numpy())
        return ids, ends[_list_ends(runs)]


def _chosen(ids: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of lists of ids that lie one after another those at the given places, and where each ends."""
    begins, counts = (np.cumsum(lengths) - lengths)[at], lengths[at]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], counts)], ends


def _list_ends(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])


def slices(batch: pa.RecordBatch, text: int, size: int = SLICE_BYTES):
    """Cut a batch of rows into batches of a bounded number of bytes (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        limit = (sizes[start - 1] if start else 0) + size
        end = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
