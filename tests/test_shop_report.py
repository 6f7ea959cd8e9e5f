import datetime as dt
from decimal import Decimal

import pytest

from gudang.plans import shop_report as sr
from gudang.sources.tables import DIM_BRAND, DIM_STORE, FACT_SALES

ORACLE = [
    ("store_brand_sales", sr.store_brand_sales_job),
    ("store_totals", sr.store_totals_job),
    ("shop_universe", sr.shop_universe_job),
    ("shop_grand_total", sr.shop_grand_total_job),
    ("pivot_brand_order", sr.pivot_brand_order_job),
    ("rank_stores", sr.rank_stores_job),
    ("shop_report", sr.shop_report_job),
    ("round_revenue", sr.round_revenue_job),
]


def _example(spark):
    ts = dt.datetime(2026, 4, 1)
    stores = spark.createDataFrame([(10, 1, "North"), (20, 2, "South"), (30, 3, "North")], DIM_STORE)
    brands = spark.createDataFrame([(1, "Asus"), (2, "HP"), (3, "Dell")], DIM_BRAND)
    rows = [
        (1, dt.date(2026, 3, 30), 10, 1, 2, Decimal("200.50")),
        (2, dt.date(2026, 3, 30), 20, 2, 1, Decimal("150.00")),
        (3, dt.date(2026, 3, 10), 10, 1, 4, Decimal("400.00")),
        (4, dt.date(2026, 3, 5), 20, 1, -1, Decimal("-100.00")),
        (5, dt.date(2026, 3, 12), 10, 2, 2, Decimal("350.50")),
        (6, dt.date(2026, 3, 31), 10, 2, 9, Decimal("900.00")),
        (7, dt.date(2026, 2, 10), 30, 3, 7, Decimal("700.00")),
    ]
    sales = spark.createDataFrame([(*r, ts, None) for r in rows], FACT_SALES)
    return sales, stores, brands


def test_worked_matrix_and_rounding(spark):
    sales, stores, brands = _example(spark)
    shop = sr.shop_report(sales, stores, brands, dt.date(2026, 3, 30))
    rows = {(r.row_kind, r.id_store, r.brand): r for r in shop.collect()}
    assert len(rows) == 4 + 2 + 2 + 1
    assert rows[("cell", 2, "Asus")].mtd_revenue == Decimal("-100.00")
    assert rows[("cell", 1, "HP")].day_revenue == 0
    assert rows[("store_total", 1, None)].mtd_revenue == Decimal("951.00")
    assert rows[("grand_total", None, None)].mtd_revenue == Decimal("1001.00")
    # Asus and HP tie on 500.50; the brand name breaks the tie.
    assert rows[("brand_total", None, "Asus")].brand_position == 1
    assert rows[("store_total", 1, None)].store_position == 1
    rounded = {(r.row_kind, r.id_store, r.brand): r for r in sr.round_revenue(shop).collect()}
    assert rounded[("cell", 1, "Asus")].day_rev == 201
    assert rounded[("grand_total", None, None)].mtd_rev == 1001
    wide = sr.shop_matrix_wide(shop).collect()
    assert [c for c in wide[0].asDict()][4:] == [
        "Asus DAY Rev", "Asus MTD Rev", "HP DAY Rev", "HP MTD Rev", "TOTAL DAY Rev", "TOTAL MTD Rev"
    ]
    total = [r for r in wide if r.is_total][0]
    assert total["TOTAL MTD Rev"] == Decimal("1001.00") and total["HP MTD Rev"] == Decimal("500.50")


def test_no_sales_gives_no_rows(spark):
    sales, stores, brands = _example(spark)
    assert sr.shop_report(sales, stores, brands, dt.date(2020, 1, 1)).count() == 0
    assert sr.shop_grand_total(sales, brands, dt.date(2020, 1, 1)).count() == 0


def test_labels_that_differ_in_case_stay_distinct():
    labels = sr.matrix_labels(["UNKNOWN", "Asus", "Unknown"], [1, 2, 3])
    assert labels[2] == ("Unknown #3 DAY Rev", "Unknown #3 MTD Rev")
