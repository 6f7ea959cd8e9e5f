import random
from collections import defaultdict

import pytest

from gudang.llm import mixing, queries


def test_targets_share_the_rest_by_weight():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 300, 2) == [150, 50, 100]
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 300, 2) == pytest.approx([20, 280 / 3, 560 / 3])
    assert mixing.source_targets([10, 10, 0], [3, 1, 2], 30, 2) == [20, 10, 0]
    assert mixing.source_targets([], [], 0, 2) == []


def test_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    r = random.Random(2)
    rows = [(i, r.choice(["a", "a", "a", "a", "é", "B", None]), r.randrange(50), "other") for i in range(900)] + [(900, "a", 0, "other"), (900, "a", 0, "other"), (None, "z", 5, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mixing.mix(docs.repartition(4)).collect()
    assert len(got) == len(rows)
    taken, targets, sizes = defaultdict(int), {}, defaultdict(int)
    for x in got:
        taken[x.source] += x.taken
        sizes[x.source] += x.size
        targets[x.source] = x.target
        assert x.taken == x.size * len(x.positions) and len(x.positions) <= 2
        assert all(0 <= p <= 1 for p in x.positions)
    names = ["B", "a", "z", "é", None]
    want = mixing.source_targets([sizes[n] for n in names], [3, 1, 2, 3, 1], 1.5 * sum(sizes.values()), 2)
    for name, target in zip(names, want):
        assert targets[name] == pytest.approx(target)
        assert abs(taken[name] - target) <= 50
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    order = [x.position for x in mixing.in_training_order(mixing.mix(docs)).collect()]
    assert order == sorted(order) and len(order) == sum(len(x.positions) for x in got)
    # The second of three sources keeps its weight, the first loses and the third gains.
    early = defaultdict(list)
    for x in got:
        early[x.source] += [p < 0.5 for p in x.positions]
    assert sum(early["B"]) / len(early["B"]) > 0.55 and sum(early["z"]) <= 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_query_counts_uses_in_the_training_order(spark, monkeypatch, tmp_path):
    """A mix that loses its second half loses it in the query's result too."""
    rows = [(i % 90, "ab"[i % 2], "word " * (i % 7)) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    whole = queries.source_mixture(spark, str(tmp_path)).collect()
    assert len(whole) == 100 and all(r.taken == r.size * len(r.positions) for r in whole)
    assert abs(sum(r.taken for r in whole) - 1.5 * sum(r.size for r in whole)) <= 12
    in_order = mixing.in_training_order
    monkeypatch.setattr(mixing, "in_training_order", lambda mixed: in_order(mixed).where("position < 0.5"))
    half = queries.source_mixture(spark, str(tmp_path)).collect()
    assert len(half) == 100 and all(p < 0.5 for r in half for p in r.positions)
    assert 0 < sum(r.taken for r in half) < sum(r.taken for r in whole)
