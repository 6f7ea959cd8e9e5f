"""Sets and files with much in common, against comparing all of them with each other."""

import random
from itertools import combinations

from gudang.operators.set_overlap import overlapping_sets
from gudang.plans import resends
from gudang.sources.tables import Tables


def test_finds_what_comparing_all_pairs_finds(spark):
    rng = random.Random(5)
    # Items 0 to 9 are in most sets; some sets hold nothing else, some are altered copies.
    sets = {}
    for i in range(90):
        common = {n for n in range(10) if rng.random() < 0.8}
        source = sets[rng.randrange(i)] if i % 3 == 2 else set()
        own = {rng.randrange(100, 100000) for _ in range(rng.choice([0, 3, 30]))}
        sets[i] = common | own | {n for n in source if rng.random() < 0.6}
    members = spark.createDataFrame([(i, n) for i, s in sets.items() for n in s], "owner long, item long")
    for percent in (30, 80):
        want = {
            (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
            for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        }
        got = [tuple(r) for r in overlapping_sets(members, percent).select("a", "b", "size_a", "size_b", "shared").collect()]
        assert len(got) == len(want) and set(got) == want


def test_equals_comparing_all_files(spark, sf0001):
    t = Tables(spark, sf0001)
    sent = {}
    for r in t.upload_requests.where("upload_type = 'sales'").collect():
        sent[r.file_name] = max(sent.get(r.file_name, (r.requested_at, r.request_id)), (r.requested_at, r.request_id))
    files, keys = {f: set() for f in sent}, {f: set() for f in sent}
    for r in t.sales_extract.collect():
        files.get(r.source_file, set()).add(tuple(r)[2:])
    for r in resends.prepare_sales_batch(t.sales_extract, t.upload_requests).collect():
        keys.get(r.source_file, set()).add((r.sale_date, r.id_store, r.brand))
    want = set()
    for a, b in combinations(sorted(sent, key=sent.get), 2):
        shared, either = len(files[a] & files[b]), len(files[a] | files[b])
        if either and 100 * shared >= 30 * either:
            want.add((a, b, len(files[a]), len(files[b]), shared, shared / either, len(keys[a] - keys[b])))
    assert {tuple(r) for r in resends.renamed_resends_job(spark, sf0001).collect()} == want and want
