import random

import pytest

from gudang.llm import line_dedup


def repeated_words(docs, size):
    """doc_id -> whether each word stands in a window that an earlier document has; by comparing all windows."""
    seen, out = set(), {}
    for key in sorted(docs):
        w = docs[key].split()
        windows = [tuple(w[i : i + size]) for i in range(len(w) - size + 1)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(size)}
        out[key] = [x for i, x in enumerate(w) if i not in gone]
        seen |= set(windows)
    return out


@pytest.mark.parametrize("size", [1, 4, 9])
def test_every_repeated_window_goes(spark, size):
    """Made-up texts of few words, full of repeats at all places."""
    r = random.Random(size)
    pool = [[r.choice("abcdefgh") + r.choice("xyz") for _ in range(r.randrange(3, 25))] for _ in range(40)]
    docs = {k: " ".join(w for _ in range(r.randrange(6)) for w in r.choice(pool)[r.randrange(3) :]) for k in range(150)}
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3), min_words=size).collect()
    assert {x.doc_id: x.text.split() for x in got} == repeated_words(docs, size)


def texts_left(spark, rows):
    return {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_passage_inside_longer_lines(spark):
    """Made-up texts: the passage starts and ends in the middle of a line."""
    half = [" ".join(f"p{k}.{i}" for i in range(30)) for k in range(2)]
    got = texts_left(spark, [(1, f"é one {' '.join(half)} two"), (2, f"x\nü three {' '.join(half)} four\ny"), (3, f"a {half[1]}\n{half[0]} b"), (4, f"c {half[1]}\n{half[0]} d")])
    assert got[2] == "x\nü three four\ny" and got[4] == "c \nd" and got[1].startswith("é one p0.0") and got[3].endswith("b")


def test_passage_that_stands_twice(spark):
    """Made-up texts: the later document has the passage twice, away from its start and end."""
    passage = "\n".join(" ".join(f"p{k}.{i}" for i in range(20)) for k in range(3))
    got = texts_left(spark, [(1, f"a\n{passage}\nb"), (2, f"a2\n{passage}\nd\n{passage}\ne")])
    assert got[2] == "a2\nd\ne"


def test_passage_of_frequent_lines(spark):
    """Made-up texts: each line of the passage occurs first in a document of its own, and in many others."""
    lines = [" ".join(f"p{k}.{i}" for i in range(20)) for k in range(3)]
    rows = [(10 * k + n, f"start {k} {n}\n{line}\nend {k} {n}") for k, line in enumerate(lines) for n in range(10)]
    got = texts_left(spark, [*rows, (100, "\n".join(["a", *lines, "b"])), (101, "\n".join(["c", *lines, "d"]))])
    assert got[101] == "c\nd" and all(got[k] == text for k, text in rows)


def test_passages_leave_later_documents(spark):
    """Made-up documents: a long passage in many places, a moved one, and short common lines."""
    line = lambda k: " ".join(f"w{k}.{i}" for i in range(20))
    passage = [line(k) for k in range(3)]
    docs = {5: [line(10), *passage, line(11)], 3: [*passage, "short"], 9: ["short", line(12), *reversed(passage), " ".join(passage)], 7: [line(13), "short"]}
    docs |= {20 + k: [line(100 + k), *passage] for k in range(12)}
    rows = [(k, "\n".join(v), "x") for k, v in docs.items()] + [(1, None, "x"), (2, "", "x"), (None, "\n".join(passage), "x"), (7, docs[7][0] + "\nshort", "x")]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, removed string").repartition(3)).collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: r.text.split("\n") for r in got}
    assert texts[3] == docs[3] and texts[7] == docs[7] and texts[9] == docs[9]
    assert texts[5] == [line(10), line(11)]
    assert all(texts[20 + k] == [line(100 + k)] for k in range(12))
    assert texts[None] == passage and texts[1] == [""]
    assert next(r.removed for r in got if r.doc_id == 5) == [1, 2, 3]
    assert line_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
