import hashlib
import math
import random

import numpy as np
import pytest

from gudang.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, key long"


def plain_codes(rows, entries):
    """Lloyd's rounds on plain lists: codes, errors and codebooks of (key, vector) rows."""
    whole = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows]
    width = len(whole[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v in whole] for p in range(4)]
    first = [v for _, v in sorted(whole)[:entries]]
    books = [[v[p * width : (p + 1) * width] for v in first] for p in range(4)]
    distance = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    near = lambda x, book: min((distance(x, c), i) for i, c in enumerate(book))
    for _ in range(4):
        for p in range(4):
            groups = {}
            for x in parts[p]:
                groups.setdefault(near(x, books[p])[1], []).append(x)
            for i, members in groups.items():
                books[p][i] = [sum(c) // len(members) for c in zip(*members)]
    found = {}
    for n, (k, _) in enumerate(whole):
        ends = [near(parts[p][n], books[p]) for p in range(4)]
        found[k] = ("".join(f"{i:02x}" for _, i in ends), sum(d for d, _ in ends))
    return found, books


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "ENTRIES", 16)
    monkeypatch.setattr(vector_codes, "OWNED", 100)
    r = random.Random(3)
    vector = lambda: [float(np.float32(r.gauss(0, 0.2))) for _ in range(12)]
    rows = [(k, vector()) for k in r.sample(range(5000), 300)]
    hot = vector()
    rows += [(5000 + k, hot) for k in range(150)]
    odd = [(-1, None), (-2, []), (-3, [1.0, None] * 6), (-4, [float("nan")] * 12), (-5, [float("inf")] * 12)]
    table = spark.createDataFrame([(k, v, k % 3, "other", 7) for k, v in rows + odd], SCHEMA).repartition(5)
    want, books = plain_codes(rows, 16)
    codebooks = vector_codes.learn_codebooks(table)
    assert codebooks.tolist() == books
    got = vector_codes.encode(table, codebooks).collect()
    assert {x.vec_id: (x.code, x.error) for x in got} == want and len(got) == len(rows)
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    assert vector_codes.digest(codebooks) == hashlib.sha256(text.encode()).hexdigest()


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 5, None, "", 0), (1, [0.5] * 5, None, "", 0), (None, [0.25] * 5, None, "", 0), (2, [1e30] * 5, 1, "", 0), (3, [0.5] * 50, 1, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    codebooks = vector_codes.learn_codebooks(table)
    got = vector_codes.encode(table, codebooks, columns=("vec_id", "label")).collect()
    assert sorted((str(x.vec_id), x.error) for x in got) == [("1", 0), ("1", 0), ("2", 0), ("None", 0)]
    none = table.limit(0)
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0


@pytest.mark.parametrize("largest", [100, 1 << 26])
def test_nearest_is_exact_and_takes_the_first_of_equals(largest):
    r = np.random.default_rng(4)
    parts, entries = r.integers(-largest, largest, (50, 3)), r.integers(-largest, largest, (9, 3))
    entries[5] = entries[2]
    apart = ((parts[:, None].astype(object) - entries) ** 2).sum(2)
    at, distance = vector_codes.nearest(parts, entries)
    assert at.tolist() == [list(row).index(min(row)) for row in apart] and distance.tolist() == [min(row) for row in apart]
