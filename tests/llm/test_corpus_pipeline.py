"""The stages on made-up documents with odd rows and columns named like those the stages add, then the whole run."""

import random

import pytest

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, position string, sha string, size string"


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents are prose, bad ones shout; some are copies or nearly so."""
    r = random.Random(5)
    folder = tmp_path_factory.mktemp("corpus")
    prose = lambda n: " ".join(r.choice(["river", "stone", "walks", "under", "green", "light", "often", "slowly"]) + r.choice(["", "s", "ly"]) for _ in range(n))
    texts = [prose(120) for _ in range(60)] + [" ".join(r.choice(["BUY", "NOW!!!", "$$$", "FREE"]) for _ in range(80)) for _ in range(60)]
    texts += [texts[0].upper(), texts[1] + " end", None, "", "one"]
    docs = [(i, t, "en", r.choice(["a", "b", None]), None if t is None else len(t), "own", "own", "own", "own") for i, t in enumerate(texts)]
    docs.append(docs[5])
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_good_documents_stay_whole(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(60)) | {121} and not ids & set(range(60, 120))
    assert set(rows_of(kept)) <= set(rows_of(docs)) and kept.where("doc_id = 5").count() == 2


def test_readers_of_good_documents_do_not_score_them_again(spark, tables):
    """Texts are scored a few at a time, whatever batches the reader's own Python functions get."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.inputFiles() and not set(kept.inputFiles()) & set(docs.inputFiles())


def test_one_of_each_group_of_copies_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    once = corpus_pipeline.drop_copies(spark, docs, tables)
    # 120 is 0 in capitals, 122 is null and 123 empty; document 5 stands twice.
    assert once.columns == docs.columns and sorted(r.doc_id for r in once.collect()) == [i for i in range(125) if i not in (0, 122)]
    apart = corpus_pipeline.drop_near_copies(spark, once, tables)
    assert apart.columns == docs.columns and sorted(r.doc_id for r in apart.collect()) == [i for i in range(125) if i not in (0, 121, 122)]


def test_mixed_documents_follow_their_position(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert sorted(mixed.columns) == sorted(docs.columns)
    got = mixed.collect()
    positions = [r.position for r in got]
    assert positions == sorted(positions) and all(0 <= p <= 1 for p in positions)
    words = lambda rows: sum(len((r.text or "").split()) for r in rows)
    assert words(got) == pytest.approx(1.5 * words(docs.collect()), rel=0.05)


def test_whole_run(spark, monkeypatch):
    monkeypatch.setattr("gudang.llm.packing.GROUP_PIECES", 100)
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert len(pieces) > 100
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).count() == 0


def test_near_copies_share_five_words(spark):
    """Made-up texts of 50 words: one changed word leaves 41 of 51 five-word shingles, two leave fewer than 80 percent."""
    words = [f"w{i}" for i in range(50)]
    one, two = [*words[:25], "x", *words[26:]], [*words[:15], "y", *words[16:35], "z", *words[36:]]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, one, two))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_packing_keeps_training_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001)
    packed = corpus_pipeline.pack_sequences(spark, mixed, sf0001).where("piece = 0").collect()
    assert sorted((r.doc_id, r.position) for r in packed) == sorted((r.doc_id, r.position) for r in mixed.collect())
    times = {}
    for r in corpus_pipeline.pack_sequences(spark, mixed, sf0001).collect():
        times.setdefault(r.sequence_id, []).append(r.position)
    means = [sum(times[k]) / len(times[k]) for k in sorted(times)]
    assert len(means) > 5 and all(a <= b + 1e-9 for a, b in zip(means, means[1:]))
