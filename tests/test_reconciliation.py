"""Stock against sales on hand-made facts, and against plain SQL."""

import datetime as dt

from conftest import assert_same_rows, sql_file
from gudang.plans import reconciliation
from gudang.sources.tables import DIM_BRAND, DIM_STORE


def test_units_between_snapshots(spark):
    day = lambda d: dt.date(2026, 5, d)
    stores, brands = spark.createDataFrame([(1, 70, "A"), (2, 80, "B")], DIM_STORE), spark.createDataFrame([(1, "HP"), (2, "Asus")], DIM_BRAND)
    stock = [(day(3), 1, 1, 10), (day(10), 1, 1, 7), (day(10), 1, 1, 1), (day(24), 1, 1, 20), (day(10), 1, 2, 5), (day(3), 2, 9, 4), (day(10), 2, 9, 4)]
    # The first two sales lie on or before the first snapshot, the last one after the last.
    sales = [(day(2), 1, 1, 50), (day(3), 1, 1, 9), (day(4), 1, 1, 3), (day(10), 1, 1, 1), (day(10), 1, 1, -2), (day(11), 1, 1, 4), (day(25), 1, 1, 100), (day(5), 2, 1, 8)]
    got = reconciliation.stock_reconciliation(
        spark.createDataFrame(stock, "stock_date date, store_id long, brand_id long, stock_volume long"),
        spark.createDataFrame(sales, "sale_date date, store_id long, brand_id long, day_qty long"), stores, brands,
    )
    assert got.columns == ["id_store", "brand", "stock_date", "prev_date", "opening", "sold", "closing", "unexplained"]
    assert sorted(map(tuple, got.collect())) == [(70, "HP", day(10), day(3), 10, 2, 8, 0), (70, "HP", day(24), day(10), 8, 4, 20, 16)]


def test_equals_sums_over_intervals(spark, sf0001):
    assert_same_rows(reconciliation.stock_reconciliation_job(spark, sf0001), sf0001, sql_file(reconciliation, "stock_reconciliation"))
