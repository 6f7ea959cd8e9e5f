"""Stores under their names of the time, and stores merged into groups, on hand-made rows."""

import datetime as dt
from decimal import Decimal

from gudang.operators.requests import SALES_HEADERS
from gudang.plans import shop_report, store_names
from gudang.sources.tables import DIM_BRAND, DIM_STORE, SALES_EXTRACT, UPLOAD_REQUESTS, Tables


def day(n):
    return dt.date(2026, 9, n)


def test_a_day_is_named_by_the_file_sent_last(spark):
    line = lambda file, row, date, store, name, brand: (file, row, date, store, name, "Laptop", "Laptop", "P", "N", brand, "", "", "1", "10")
    lines = [
        line("a", 1, "1/9/2026", "7", "Old", "Asus"), line("a", 2, "1/9/2026", "7", "Older", "Acer"), line("b", 1, "1/9/2026", "7", "New", "Acer"),
        line("b", 2, "1/9/2026", "7", "unknown store", "HP"), line("b", 3, "2/9/2026", "7", None, "HP"), line("c", 1, "3/9/2026", "7", "Stray", "HP"),
    ]
    at = lambda hour: dt.datetime(2026, 9, 5, hour, tzinfo=dt.timezone.utc)
    # File a has the later id but was asked for first; c was never asked for.
    requests = [(2, "a", "sales", None, at(1), None, list(SALES_HEADERS)), (1, "b", "sales", None, at(2), None, list(SALES_HEADERS))]
    got = store_names.names_by_day(spark.createDataFrame(lines, SALES_EXTRACT), spark.createDataFrame(requests, UPLOAD_REQUESTS))
    assert sorted(map(tuple, got.select("sale_date", "id_store", "store_name").collect())) == [(day(1), 7, "New"), (day(3), 7, "Stray")]


def test_names_hold_until_the_next_one(spark):
    sales = [(day(d), s, b, 1, Decimal(5)) for s in (1, 2, 3, 4) for d in (1, 4, 8) for b in ("HP", "Asus")]
    names = [(day(3), 1, "A2"), (day(8), 1, "A3"), (day(3), 2, "B2"), (day(6), 3, "C2")]
    stores = [(1, 1, "A1"), (2, 2, "Unknown Store"), (9, 9, "Z")]
    got = store_names.sales_as_named(
        spark.createDataFrame(sales, "sale_date date, id_store long, brand string, day_qty long, day_revenue decimal(18,2)"),
        spark.createDataFrame(names, "sale_date date, id_store long, store_name string"), spark.createDataFrame(stores, DIM_STORE),
    ).collect()
    assert {(r.day_qty, r.day_revenue) for r in got} == {(2, Decimal(10))}
    by_store = {s: [r.store_name for r in sorted(got) if r.id_store == s] for s in (1, 2, 3, 4)}
    assert by_store == {1: ["A1", "A2", "A3"], 2: ["B2"] * 3, 3: ["C2"] * 3, 4: ["UNKNOWN STORE"] * 3} and len(got) == 12


def test_grouped_stores_report_once(spark):
    facts = [(day(1), 1, 1, 1, Decimal(10)), (day(30), 2, 1, 1, Decimal(20)), (day(30), 3, 2, 1, Decimal(30)), (dt.date(2026, 8, 1), 4, 2, 1, Decimal(99))]
    stores = [(1, 70, "B"), (2, 80, "A"), (3, 90, "C"), (4, 60, "A")]
    groups = [(70, 60), (80, 60), (60, 60), (90, 90), (50, 50)]
    got = store_names.store_group_matrix(
        spark.createDataFrame(facts, "sale_date date, store_id long, brand_id long, day_qty long, day_revenue decimal(18,2)"),
        spark.createDataFrame(stores, DIM_STORE), spark.createDataFrame([(1, "HP"), (2, "Asus")], DIM_BRAND),
        spark.createDataFrame(groups, "id_store long, group_id long"), day(30),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("cell", 60, "B", 2, "HP", 1, 2, 20, 30), ("cell", 60, "B", 2, "Asus", 1, 1, 0, 0),
        ("cell", 90, "C", 1, "HP", 2, 2, 0, 0), ("cell", 90, "C", 1, "Asus", 2, 1, 30, 30),
        ("store_total", 60, "B", 2, None, 1, None, 20, 30), ("store_total", 90, "C", 1, None, 2, None, 30, 30),
        ("brand_total", None, None, None, "Asus", None, 1, 30, 30), ("brand_total", None, None, None, "HP", None, 2, 20, 30),
        ("grand_total", None, None, None, None, None, None, 50, 60),
    }


def test_totals_equal_the_plain_matrix(spark, sf0001):
    t = Tables(spark, sf0001)
    totals = lambda df: sorted((r.brand or "", r.day_revenue, r.mtd_revenue) for r in df.where("row_kind in ('brand_total', 'grand_total')").collect())
    assert totals(store_names.store_group_matrix_job(spark, sf0001)) == totals(shop_report.shop_report(t.fact_sales, t.dim_store, t.dim_brand, "2026-09-30"))
