"""Queue loading against a brute-force replay, one request at a time in Python.

The replay takes the prepared batches and applies each request in queue
order to a dictionary of facts, counting inserts and updates as it goes.
The set-based load must end in the same facts, log rows and store names.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gudang.operators import cleaning as C
from gudang.operators.requests import ordered_requests, snapshot_dates
from gudang.plans import loading as Lo
from gudang.plans.periods import FALLBACK_SNAPSHOT_DATE
from gudang.sources.tables import Tables


def _replay(spark, tables_dir):
    t = Tables(spark, tables_dir)
    reqs = ordered_requests(t.upload_requests).orderBy("seq").collect()
    sales = C.prepare_sales_batch(t.sales_extract, None).collect()
    stock = C.prepare_stock_batch(t.stock_extract, t.upload_requests, FALLBACK_SNAPSHOT_DATE, check_headers=False).collect()
    snap = {r.file_name: r.snapshot_date for r in snapshot_dates(t.upload_requests, t.stock_extract, FALLBACK_SNAPSHOT_DATE).collect()}
    by_file = {}
    for r in sales:
        by_file.setdefault(("sales", r.source_file), []).append(r)
    for r in stock:
        by_file.setdefault(("stock", r.source_file), []).append(r)
    stores = {r.id: (r.id_store, r.store_name) for r in t.dim_store.collect()}
    brands = {r.id: r.brand for r in t.dim_brand.collect()}
    store_name = {sid: name for sid, name in stores.values()}
    facts = {"sales": {}, "stock": {}}
    for r in t.fact_sales.collect():
        if r.store_id in stores and r.brand_id in brands:
            facts["sales"][(r.sale_date, stores[r.store_id][0], brands[r.brand_id])] = (r.day_qty, r.day_revenue)
    for r in t.fact_stock.collect():
        if r.store_id in stores and r.brand_id in brands:
            facts["stock"][(r.stock_date, stores[r.store_id][0], brands[r.brand_id])] = (
                r.new_stock, r.error_new_units or 0, r.demo_units, r.stock_volume)
    log = {}
    for q in reqs:
        kind = q.upload_type
        if not q.ok:
            log[q.request_id] = ("failed", 0, 0, snap.get(q.file_name) if kind == "stock" else None,
                                 "Missing required columns: " + ", ".join(q.missing))
            continue
        rows = by_file.get((kind, q.file_name), [])
        ins = upd = 0
        names = {}
        for r in rows:
            day = r.sale_date if kind == "sales" else r.stock_date
            key = (day, r.id_store, r.brand)
            if key in facts[kind]:
                upd += 1
            else:
                ins += 1
            facts[kind][key] = (r.day_qty, r.day_revenue) if kind == "sales" else (
                r.new_stock, r.error_new_units, r.demo_units, r.stock_volume)
            cur = names.get(r.id_store)
            if cur is None or (day, r.brand) > cur[0]:
                names[r.id_store] = ((day, r.brand), r.store_name)
        for sid, (_, name) in names.items():
            store_name[sid] = name
        newest = max((r.sale_date for r in rows), default=None) if kind == "sales" else snap.get(q.file_name)
        log[q.request_id] = ("success", ins, upd, newest, None)
    return facts, log, store_name


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_load_matches_replay(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    facts, log, store_name = _replay(spark, tables_dir)
    t = Tables(spark, tables_dir)
    wh = Lo.Warehouse.create_from(spark, tables_dir, tempfile.mkdtemp(prefix="wh-"))
    run_ids = Lo.process_queue(
        spark, wh, t.upload_requests, t.sales_extract, t.stock_extract, requests_per_run=7,
        loaded_at=dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc),
    )
    assert len(run_ids) >= 2
    got_sales = {(r.sale_date, r.id_store, r.brand): (r.day_qty, r.day_revenue)
                 for r in Lo.facts_with_natural_keys(wh, "fact_sales").collect()}
    assert got_sales == facts["sales"]
    got_stock = {(r.stock_date, r.id_store, r.brand): (r.new_stock, r.error_new_units, r.demo_units, r.stock_volume)
                 for r in Lo.facts_with_natural_keys(wh, "fact_stock").collect()}
    assert got_stock == facts["stock"]
    got_log = {r.request_id: (r.status, r.rows_inserted, r.rows_updated, r.upload_date, r.error_message)
               for r in Lo.run_outcomes(wh, run_ids).collect()}
    assert got_log == log
    dims = {r.id_store: r.store_name for r in wh.read("dim_store").collect()}
    assert dims == store_name
    ids = wh.read("fact_sales").select("id")
    assert ids.count() == ids.distinct().count()
    # A second call finds nothing pending and changes nothing.
    assert Lo.process_queue(spark, wh, t.upload_requests, t.sales_extract, t.stock_extract) == []


def test_stop_between_stage_and_publish_recovers(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, tables_dir)
    clock = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    full = Lo.Warehouse.create_from(spark, tables_dir, tempfile.mkdtemp(prefix="wh-"))
    Lo.process_queue(spark, full, t.upload_requests, t.sales_extract, t.stock_extract, loaded_at=clock)
    stopped = Lo.Warehouse.create_from(spark, tables_dir, tempfile.mkdtemp(prefix="wh-"))
    Lo.process_queue(spark, stopped, t.upload_requests, t.sales_extract, t.stock_extract, loaded_at=clock,
                     requests_per_run=5, stop_after_stage=True)
    Lo.process_queue(spark, stopped, t.upload_requests, t.sales_extract, t.stock_extract, loaded_at=clock)
    for name in ("fact_sales", "fact_stock"):
        a = Lo.facts_with_natural_keys(full, name)
        b = Lo.facts_with_natural_keys(stopped, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    cols = ["upload_type", "file_name", "upload_date", "rows_inserted", "rows_updated", "status"]
    la, lb = full.read("upload_log").select(*cols), stopped.read("upload_log").select(*cols)
    assert la.exceptAll(lb).count() == 0 and lb.exceptAll(la).count() == 0
    assert full.read("dim_store").exceptAll(stopped.read("dim_store")).count() == 0
    assert stopped.read("fact_sales").where(F.col("uploaded_at") == F.lit(clock)).count() > 0
