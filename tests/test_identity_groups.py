"""Store identity groups against a brute-force union-find over the same name links."""

import os

from gudang.plans import extracts as X
from gudang.sources.tables import Tables


def _names(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = [(r.id_store, r.store_name) for r in t.dim_store.collect()]
    for table in (t.sales_extract, t.stock_extract):
        rows += [(r.id_store, r.store_name) for r in table.select("id_store", "store_name").distinct().collect()]
    return rows


def _store_id(text):
    if text is None:
        return None
    try:
        from decimal import Decimal, InvalidOperation

        v = Decimal(str(text).strip())
        return int(v) if v.is_finite() and abs(v) < 2**31 else None
    except (InvalidOperation, ValueError):
        return None


def test_groups_match_union_find(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for raw_id, name in _names(spark, tables_dir):
        sid = raw_id if isinstance(raw_id, int) else _store_id(raw_id)
        if sid is None:
            continue
        parent.setdefault(sid, sid)
        key = " ".join(str(name or "").split()).lower()
        if key and key != "unknown store":
            by_name.setdefault(key, []).append(sid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {}
    for sid in parent:
        expected.setdefault(find(sid), []).append(sid)
    want = {sid: (min(g), len(g)) for g in expected.values() for sid in g}
    got = {r.id_store: (r.group_id, r.group_size) for r in X.store_identity_groups_job(spark, tables_dir).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())
