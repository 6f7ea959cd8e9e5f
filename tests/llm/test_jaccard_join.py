import random

import numpy as np
import pytest

from gudang.llm import jaccard_join, shingles
from tests.conftest import data_dir
from tests.llm.text_rules import lower_ascii, words


def brute_force(rows, percent=85):
    """doc_id -> (set size, smallest reachable doc_id), by comparing all pairs."""
    sets = {}
    for key, text in rows:
        w = words(lower_ascii(text))
        sets[key] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {k: (len(sets[k]), top(k)) for k in sets}


def answer(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.select("doc_id", "n_shingles", "component_id").collect()}


def made_texts(seed):
    """Made-up texts: originals, chains of edits near the threshold, and a passage that many share."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(60)]
    texts = []
    for size in (3, 5, 9, 20, 60, 66, 75, 100, 300, 700):
        for _ in range(4):
            w = [word() for _ in range(size)]
            if r.random() < 0.5:
                w += passage
            texts.append(w)
            for _ in range(6):
                w = list(w)
                for _ in range(max(1, len(w) // 60)):
                    w[r.randrange(len(w))] = word()
                if r.random() < 0.3:
                    w += [word() for _ in range(len(w) // 20)]
                texts.append(w)
    r.shuffle(texts)
    return [(i * 7 % 1009, r.choice((" ", "\n", "\t ")).join(w)) for i, w in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = made_texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert answer(jaccard_join.similar_groups(df)) == brute_force(rows)


def test_groups_on_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert answer(jaccard_join.similar_groups(docs)) == brute_force(rows)


def test_odd_rows(spark):
    """Null and blank texts stand alone, repeated rows and short texts group, other columns don't matter."""
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "One two", 0), (5, "one\ttwo", 0), (5, "one\ttwo", 0), (6, "one two three", 0), (None, "one two", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df).collect()), key=str)
    assert got == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6), (None, 1, None)], key=str)
    assert jaccard_join.similar_groups(df.limit(0)).count() == 0


def test_common_signatures_bring_few_documents_together(spark):
    """What 300 documents share pairs none of them, while two that share enough else still meet."""
    everywhere = [(mark, doc, 100, doc) for doc in range(300) for mark in range(8)]
    own = [(1000 + 20 * doc + i, doc, 100, doc) for doc in range(300) for i in range(12)]
    both = [(9000 + i, doc, 100, doc) for doc in (7, 8) for i in range(6)]
    df = spark.createDataFrame(everywhere + own + both, "mark long, doc_id long, size long, group long")
    marks = jaccard_join.open_signatures(df, 85)
    assert {(r.a, r.b) for r in jaccard_join.meetings(marks, 85).collect()} == {(7, 8)}
    assert [tuple(r) for r in jaccard_join.candidates(marks, 85).collect()] == [(7, 8, 100)]


def test_similar_sets_share_signatures():
    r = np.random.default_rng(3)
    frequency = r.integers(0, 9, shingles.CELLS)
    for size in (1, 2, 7, 40, 63, 64, 65, 74, 75, 96, 97, 500, 3000):
        for _ in range(40):
            x = np.unique(r.integers(0, 2**64, size, np.uint64))
            most = (100 - 85) * len(x) // 85  # numbers in which a similar, larger set may differ
            y = np.unique(np.concatenate([x, r.integers(0, 2**64, r.integers(0, most + 1), np.uint64)]))
            cut = min(len(x) * 15 // 100, most - (len(y) - len(x)))
            if cut > 0:
                y = np.delete(y, r.choice(len(y), cut, replace=False))
            shared = len(np.intersect1d(x, y))
            if 100 * shared >= 85 * (len(x) + len(y) - shared):
                common = np.intersect1d(shingles.signatures(x, 85, frequency), shingles.signatures(y, 85, frequency))
                overlap, after = -(-85 * (len(x) + len(y)) // 185), -(-85 * max(len(x), len(y)) // 100) - shingles.COMMON
                assert len(common) >= overlap - max(after, 0)


def test_tree_finds_what_pairs_find():
    r = np.random.default_rng(5)
    base = np.unique(r.integers(0, 500, 200).astype(np.uint64))
    sets = [np.unique(np.concatenate([r.choice(base, r.integers(1, len(base)), replace=False), r.integers(0, 500, r.integers(0, 9)).astype(np.uint64)])) for _ in range(80)]
    tree = jaccard_join.PrefixTree(sets, 60)
    for q in sets[::7]:
        want = {i for i, s in enumerate(sets) if 100 * len(np.intersect1d(q, s)) >= 60 * len(np.union1d(q, s))}
        assert set(tree.similar(q)) == want
