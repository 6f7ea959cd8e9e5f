import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, sql_file

from gudang.plans import brand_report as br
from gudang.sources.tables import DIM_BRAND, FACT_SALES, FACT_STOCK


def test_brand_period_sales_matches_sql(spark, sf001):
    df = br.brand_period_sales_job(spark, sf001)
    assert_same_rows(df, sf001, sql_file(br, "brand_period_sales"))


def _worked_example(spark):
    """Small warehouse with a return, a tie, a same-period-only brand and a clamp."""
    brands = spark.createDataFrame([(1, "Asus"), (2, "HP"), (3, "Dell"), (4, "Apple")], DIM_BRAND)
    ts = dt.datetime(2026, 4, 1)
    sales_rows = [
        (1, dt.date(2026, 3, 30), 1, 1, 2, Decimal("200.50")),
        (2, dt.date(2026, 3, 30), 2, 2, 1, Decimal("150.00")),
        (3, dt.date(2026, 3, 10), 1, 1, 4, Decimal("400.00")),
        (4, dt.date(2026, 3, 5), 2, 1, -1, Decimal("-100.00")),
        (5, dt.date(2026, 3, 12), 1, 2, 2, Decimal("350.50")),
        (6, dt.date(2026, 3, 31), 1, 2, 9, Decimal("900.00")),
        (7, dt.date(2026, 2, 28), 1, 1, 4, Decimal("400.00")),
        (8, dt.date(2026, 2, 10), 2, 3, 7, Decimal("700.00")),
        (9, dt.date(2026, 1, 31), 1, 1, 5, Decimal("500.00")),
    ]
    sales = spark.createDataFrame([(*r, ts, "t") for r in sales_rows], FACT_SALES)
    stock_rows = [
        (1, dt.date(2026, 3, 29), 1, 1, 7, 1, 2, 10),
        (2, dt.date(2026, 3, 29), 2, 4, 3, None, 1, 4),
        (3, dt.date(2026, 3, 30), 1, 1, 99, 0, 0, 99),
    ]
    stock = spark.createDataFrame([(*r, ts, "t") for r in stock_rows], FACT_STOCK)
    return sales, stock, brands


def test_worked_report(spark):
    sales, stock, brands = _worked_example(spark)
    rows = {
        r.brand: r
        for r in br.brand_report(sales, stock, brands, dt.date(2026, 3, 30), dt.date(2026, 3, 29)).collect()
    }
    assert set(rows) == {"Asus", "HP", "Apple", "GRAND TOTAL"}
    asus, hp, apple, total = rows["Asus"], rows["HP"], rows["Apple"], rows["GRAND TOTAL"]
    assert (asus.day_qty, asus.day_revenue, asus.mtd_qty, asus.mtd_revenue) == (2, Decimal("200.50"), 5, Decimal("500.50"))
    assert (asus.sp_qty, asus.sp_revenue) == (4, Decimal("400.00"))
    assert (asus.new_stock, asus.error_new_units, asus.demo_units, asus.stock_volume) == (7, 1, 2, 10)
    assert asus.stock_days == 60.0 and abs(asus.growth_rate - 0.25125) < 1e-12
    assert (hp.mtd_revenue, hp.growth_rate, hp.stock_days) == (Decimal("500.50"), 0.0, 0.0)
    assert (asus.position, hp.position, apple.position, total.position) == (1, 2, 3, 4)
    assert apple.error_new_units == 0 and apple.new_stock == 3
    assert total.is_total and total.mtd_revenue == Decimal("1001.00") and total.sp_revenue == Decimal("400.00")
    assert total.stock_days == 52.5 and abs(total.growth_rate - 1.5025) < 1e-12


def test_empty_report_is_one_zero_total(spark):
    sales, stock, brands = _worked_example(spark)
    rows = br.brand_report(sales, stock, brands, dt.date(2020, 1, 1), dt.date(2020, 1, 1)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.is_total and r.position == 1 and r.mtd_revenue == 0 and r.stock_days == 0.0
