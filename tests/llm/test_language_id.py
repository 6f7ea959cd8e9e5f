import zlib

import numpy as np
import pytest

from gudang.llm import language_id, queries
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["xf", "hf", "bf", "xb", "hb", "bb", "out", "bias"])
def test_gradient_equals_difference_of_losses(name):
    network = language_id.Network(3, units=4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, labels = np.frombuffer(b"abcaabccbaab", np.uint8).reshape(3, 4), np.array([0, 2, 1])
    _, found = network.gradients(words, labels)
    weights = network.weights[name]
    for at in list(zip(*np.nonzero(found[name])))[:6]:
        losses = []
        for step in (1e-3, -1e-3):
            weights[at] += step
            losses.append(network.gradients(words, labels)[0])
            weights[at] -= step
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(found[name][at], rel=0.02, abs=1e-5)


def test_languages_of_documents_not_learnt_from(spark):
    tables = data_dir("sf0.01")
    got = queries.language_predictions(spark, tables).collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    assert len(got) == len(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    unseen = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out]
    assert len(unseen) > 200 and np.mean(unseen) > 0.95


def test_odd_texts(spark):
    rows = [(i, t, lang, "x", 5.0) for i in range(40) for t, lang in ((f"the cat sat {'on' * (i % 5)}", "en"), (f"żółw gęś {'źdźbło ' * (i % 4)}", "pl"))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double")
    learnt = language_id.train(table)
    assert learnt[0] == ["en", "pl"]
    odd = [(1, None), (2, ""), (3, "12 -- !\n"), (4, "the cat\tsat" * 50_000), (4, "gęś"), (None, "gęś"), (5, "żółw" * 20_000), (6, "漢")]
    texts = spark.createDataFrame([(k, t, None, "x", 5.0) for k, t in odd], table.schema)
    got = language_id.identify(texts, *learnt).collect()
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "en", "pl"] and [r.lang_pred for r in got[5:7]] == ["pl", "pl"]
    assert got[7].lang_pred in ("en", "pl") and got[0].score == 0
    none = language_id.identify(texts, *language_id.train(table.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}
