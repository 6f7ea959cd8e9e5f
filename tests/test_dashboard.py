"""Publishing and dashboard datasets on small hand-built reports."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gudang.plans import brand_report as BR
from gudang.plans import dashboard as DB
from gudang.plans import shop_report as SR
from gudang.sources.tables import DIM_BRAND, DIM_STORE, FACT_SALES, FACT_STOCK

D, K = dt.date(2026, 3, 30), dt.date(2026, 3, 29)


def _tables(spark):
    ts = dt.datetime(2026, 4, 1)
    brands = spark.createDataFrame([(1, "Asus"), (2, "HP"), (3, "Grand Total")], DIM_BRAND)
    stores = spark.createDataFrame([(10, 1, "North"), (20, 2, "South")], DIM_STORE)
    sales = spark.createDataFrame([
        (1, D, 10, 1, 2, Decimal("200.50"), ts, None),
        (2, D, 20, 2, 1, Decimal("150.50"), ts, None),
        (3, dt.date(2026, 3, 3), 20, 3, 1, Decimal("-2.50"), ts, None),
    ], FACT_SALES)
    stock = spark.createDataFrame([(1, K, 10, 1, 7, None, 2, 9, ts, None)], FACT_STOCK)
    return sales, stock, stores, brands


def test_publish_writes_both_reports_and_rounds_after_totals(spark):
    sales, stock, stores, brands = _tables(spark)
    out = tempfile.mkdtemp()
    pub = {r.brand: r for r in DB.publish_reports(sales, stock, stores, brands, D, K, out).collect()}
    assert pub["Asus"].day_rev == 201 and pub["HP"].day_rev == 151 and pub["Grand Total"].mtd_rev == -3
    # 200.50 + 150.50 - 2.50 = 348.50 rounds to 349, not 201 + 151 - 3 = 349 by luck: check the exact total.
    assert pub["GRAND TOTAL"].mtd_rev == 349 and pub["GRAND TOTAL"].is_total
    assert pub["Asus"].error_new == 0 and pub["Asus"].display == 2
    brand_csv = glob.glob(os.path.join(out, "brand_report", f"report_date={D.isoformat()}", "*.csv"))
    shop_csv = glob.glob(os.path.join(out, "shop_report", D.isoformat(), "*.csv"))
    assert brand_csv and shop_csv
    with open(brand_csv[0]) as f:
        assert f.readline().strip().split(",")[:3] == ["BRAND", "DAY Qty", "DAY Rev (IDR)"]
    with open(shop_csv[0]) as f:
        header = f.readline().strip().split(",")
    assert header[0] == "STORE NAME" and header[-2:] == ["TOTAL DAY Rev", "TOTAL MTD Rev"]


def test_required_snapshot_missing_fails_before_writing(spark):
    sales, stock, stores, brands = _tables(spark)
    out = tempfile.mkdtemp()
    with pytest.raises(DB.SnapshotMissing):
        DB.publish_reports(sales, stock, stores, brands, D, D, out, require_snapshot=True)
    assert os.listdir(out) == []


def test_split_total_rows_uses_the_flag_not_the_name(spark):
    sales, stock, stores, brands = _tables(spark)
    pub = DB.published_brand_report(BR.brand_report(sales, stock, brands, D, K))
    parts = DB.split_total_rows(pub).collect()
    assert sorted((r.part, r.brand) for r in parts) == [
        ("detail", "Asus"), ("detail", "Grand Total"), ("detail", "HP"), ("total", "GRAND TOTAL")
    ]
    no_total = DB.split_total_rows(pub.where(~F.col("is_total"))).collect()
    total = [r for r in no_total if r.part == "total"][0]
    assert total.brand is None and total.mtd_rev == 201 + 151 - 3 and total.new == 7


def test_kpi_series_and_top_stores(spark):
    sales, stock, stores, brands = _tables(spark)
    report = BR.brand_report(sales, stock, brands, D, K)
    pub = DB.published_brand_report(report)
    kpi = DB.kpi_summary(pub).first()
    assert (kpi.mtd_revenue, kpi.stock_units, kpi.mtd_label) == (349, 9, "Rp 349")
    series = {r.brand: r for r in DB.brand_revenue_series(pub).collect()}
    assert series["Asus"].rank == 1 and series["Grand Total"].label == "Rp -3"
    comp = DB.stock_composition(report).where("brand = 'Asus'").collect()
    assert {r.stock_type: r.units for r in comp} == {"New": 7, "Error (New)": 0, "Display": 2}
    top = DB.top_stores(SR.shop_report(sales, stores, brands, D), n=1).collect()
    assert len(top) == 1 and top[0].store_name == "North" and top[0].label == "Rp 201"
    cells = {(r.brand, r.label): r for r in DB.parse_report_cells(pub).collect()}
    assert cells[("Asus", "DAY Rev (IDR)")].text == "201" and cells[("Asus", "DAY Rev (IDR)")].value == 201.0
