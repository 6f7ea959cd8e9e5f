import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gudang.llm import packing, token_files, tokens
from gudang.session import work_folder
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n ", "a<|endoftext|>b  c d　e", "Σ ΟΔΟΣ Áb ́x \x85y\x1cz", "word " * 9000, "a ~ b~c ~~ d", "They're. A.'s b,'ll é.b q.́ (d) ok!?", "<|ENDOFTEXT|> a.<|endoftext|>.b"]


def test_batches_encode_like_whole_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()
    texts = [r.text for r in docs] + ODD
    ids, ends = tokens.BatchTokenizer(MODEL).encode(pa.array(texts))
    whole = Tokenizer.from_file(MODEL)
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_pieces_and_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 60)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate([*ODD, "twice"])] + [(10**6 + len(ODD), "twice")], "doc_id long, text string"))
    rows = packing.pack(packing.token_pieces(docs, MODEL)).collect()
    whole, texts = Tokenizer.from_file(MODEL), {r.doc_id: r.text for r in docs.collect()}
    ids = {k: whole.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values())) + len(ids[10**6 + len(ODD)])
    sequences = defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (r.start, r.length, r.ids_crc32) == (4096 * r.piece, len(part), zlib.crc32(part.tobytes()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= 4096
    least = packing.lower_bound(np.array([r.length for r in rows]))
    assert least <= len(sequences) <= 1.1 * least + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), MODEL)).count() == 0


def test_bound_never_exceeds_a_packing():
    r = np.random.default_rng(1)
    for high in (30, 60, 100):
        for _ in range(50):
            sizes = r.integers(1, high + 1, r.integers(1, 60))
            bins, offsets, used = packing.best_fit(sizes, 100)
            assert packing.lower_bound(sizes, 100) <= used
            assert max(np.bincount(bins, sizes)) <= 100 and used == len(set(bins))


def test_token_files_give_every_count(spark):
    """Small blocks, so that documents cross them; a made-up text names the separator."""
    folder = work_folder(spark, "test-tokens")
    texts = ["one two three", None, "x<|endoftext|>y", "word " * 50, "", "last"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    token_files.write_token_files(docs, f"{folder}/ids", MODEL, 49407).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    whole = Tokenizer.from_file(MODEL)
    whole.encode_special_tokens = True
    want = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for size in (1, 3, 7, 1000):
        counts = token_files.count_tokens(places, f"{folder}/ids", 49407, block_ids=size)
        assert {r.doc_id: r.n_tokens for r in places.join(counts, ["file", "place"]).collect()} == want


def test_sequences_follow_positions(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    r = np.random.default_rng(2)
    rows = [(i, int(n), i / 2000) for i, n in enumerate(r.integers(1, 60, 2000))]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, position double").repartition(4)
    packed = packing.pack(pieces, 100, position="position").collect()
    assert sorted(p.doc_id for p in packed) == list(range(2000))
    sequences = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append(p)
    assert all(sum(p.length for p in s) <= 100 and len({p.offset for p in s}) == len(s) for s in sequences.values())
    means = [np.mean([p.position for p in sequences[k]]) for k in sorted(sequences)]
    assert np.corrcoef(means, np.arange(len(means)))[0, 1] > 0.98
