import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gudang.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def proofs(leaves):
    """The root of a plain Merkle tree, and each leaf's siblings with their sides."""
    steps = [[] for _ in leaves]
    own, level = list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for steps_, i in zip(steps, own):
            other = i ^ 1
            steps_.append((other < i, level[other] if other < len(level) else ""))
        level = [H(*level[i : i + 2]) for i in range(0, len(level), 2)]
        own = [i // 2 for i in own]
    return level[0], steps


def folded(digest, steps):
    for left, other in steps:
        digest = H(other, digest) if left else H(digest, other)
    return digest


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest_equals_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    r = random.Random(height)
    rows = [(i, r.choice(["s", None]), r.choice(["en"] * 6 + ["é", "de", "", None]), r.choice([5, None]), r.choice(["ü" * 5, "", None]), "x") for i in r.sample(range(999), 70)]
    rows += [(2000, "s", "fr", 3, "long " * 20_000, "x"), (2001, "s", "=", 1, "a", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    hit = lambda row: zlib.crc32(str(row[0]).encode()) % 7 == 0
    longer = F.when(manifest.altered(F.col("doc_id")), F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = {x.doc_id: x for x in manifest.prove(table, "lang", ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": longer}).collect()}
    assert len(got) == len(rows)

    langs = sorted({x[2] for x in rows}, key=lambda n: (n is not None, (n or "").encode()))
    groups = [sorted(x for x in rows if x[2] == n) for n in langs]
    trees = [proofs([leaf(x) for x in group]) for group in groups]
    root, above = proofs([subroot for subroot, _ in trees])
    for group, (subroot, steps), upper in zip(groups, trees, above):
        for row, path in zip(group, steps):
            path = path + upper
            changed = leaf((*row[:3], row[3] and row[3] + 1, row[4])) if hit(row) else leaf(row)
            end = folded(changed, path)
            want = (row[0], leaf(row), subroot, root, H(*[other for _, other in path]), end, end == root)
            assert tuple(got[row[0]]) == want
    assert {x.verified for x in got.values()} == {True, False}


def test_repeated_rows_single_row_and_none(spark):
    row = (None, None, None, None, None, "x")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    one = manifest.prove(spark.createDataFrame([row], SCHEMA), "lang", values, {}).collect()
    assert [tuple(x) for x in one] == [(None, leaf(row), leaf(row), leaf(row), H(), leaf(row), True)]
    several = manifest.prove(spark.createDataFrame([row] * 3, SCHEMA), "lang", values, {}).collect()
    assert len(several) == 3 and all(x.verified for x in several)
    assert manifest.prove(spark.createDataFrame([], SCHEMA), "lang", values, {}).count() == 0


@pytest.mark.parametrize("levels", range(1, 9))
def test_addresses_split_trees_at_half_their_height(levels):
    def order(levels, depth, index):
        """Nodes of a subtree in the order of its cells."""
        if levels == 1:
            return [(depth, index)]
        top = levels // 2
        below = [(depth + top, (index << top) + i) for i in range(1 << top)]
        return order(top, depth, index) + [n for d, i in below for n in order(levels - top, d, i)]

    for at, (depth, index) in enumerate(order(levels, 0, 0)):
        assert manifest.address(levels, depth, np.array([index])).tolist() == [at]
