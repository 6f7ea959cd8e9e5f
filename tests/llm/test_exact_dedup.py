import hashlib
from collections import defaultdict

from gudang.llm import exact_dedup
from tests.llm.text_rules import lower_ascii


def test_copies_match_comparison_of_texts(spark):
    """Made-up texts around the block size, with case changes, repeated rows and texts that share blocks."""
    n = exact_dedup.BLOCK
    long = "".join(f"{i:05d} é" for i in range(n))
    texts = ["", None, "a", "A", "É", "é", long, long.upper(), long[:-1], long[:n], long[:n] * 2, long[:n] * 3, long[: n + 1], "x\ny", "x\nY", long]
    rows = [(i * 3 % 17, t, "z") for i, t in enumerate(texts)] + [(0, "", "z"), (None, "a", "z"), (None, "only here", "z")]
    got = exact_dedup.copies(spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(3)).collect()
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[lower_ascii(text)].append(key)
    want = []
    for text, keys in groups.items():
        keep = max((k for k in keys if k is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = [k == keep and k not in keys[:i] for i, k in enumerate(keys)]
        want += [(k, keep, len(keys), stays, digest) for k, stays in zip(keys, kept)]
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_no_rows(spark):
    assert exact_dedup.copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
