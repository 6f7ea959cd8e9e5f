"""Products' sales against stock: hand-made files, and the totals of a load."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gudang.operators.requests import SALES_HEADERS, STOCK_HEADERS
from gudang.plans import loading, sell_through
from gudang.sources.tables import SALES_EXTRACT, STOCK_EXTRACT, UPLOAD_REQUESTS


def test_each_fact_counts_the_lines_of_one_file(spark):
    sold = lambda file, row, date, code, qty, brand="HP": (file, row, date, "7", "S", "Laptop", "Laptop", code, f"Laptop {code}", brand, "", "", qty, "100.50")
    sales = [
        sold("a", 1, "3/12/2026", "X", "5"), sold("a", 2, "3/12/2026", "Y", "1"), sold("a", 3, "4/12/2026", "X", "2"),
        # The newer file holds HP on 3 December again, without Y.
        sold("b", 1, "3/12/2026", " X ", "4"), sold("b", 1, "3/12/2026", " X ", "4"), sold("b", 2, "3/12/2026", "x", "-1"), sold("b", 3, "30/11/2026", "Z", "9"),
        sold("b", 4, "5/12/2026", None, "1"), sold("b", 5, "6/12/2026", "  ", "1"), sold("never sent", 1, "7/12/2026", "X", "50"),
    ]
    held = lambda file, row, code, status, qty: (file, row, "7", "S", "Laptop", "Laptop", "", code, "Laptop HP", status, qty, "")
    stock = [
        held("s20261227", 1, "X", "1-New", "3"), held("s20261227", 2, "X", "3-Show", "1"), held("s20261227", 3, "W", "2-Used", "8"),
        held("s20261220", 1, "V", "1-New", "3"), held("s20261227", 4, None, "5-Error (New)", "2"),
    ]
    at = lambda hour: dt.datetime(2026, 12, 31, hour, tzinfo=dt.timezone.utc)
    requests = [(i, f, "stock" if f[0] == "s" else "sales", None, at(i), None, list(STOCK_HEADERS if f[0] == "s" else SALES_HEADERS)) for i, f in enumerate(["a", "b", "s20261227", "s20261220"])]
    got = sell_through.product_sell_through(
        spark.createDataFrame(sales, SALES_EXTRACT), spark.createDataFrame(stock, STOCK_EXTRACT), spark.createDataFrame(requests, UPLOAD_REQUESTS), "2026-12-31", "2026-12-27"
    )
    rows = {r.product_code: tuple(r)[2:] for r in got.collect()}
    price = Decimal("100.50")
    assert rows == {
        "X": (6, 2 * price, 3, 0, 1, 4, 4 / (6 / 31)), "x": (-1, price, 0, 0, 0, 0, 0.0), "W": (0, 0, 0, 0, 0, 0, 0.0), None: (2, 2 * price, 0, 2, 0, 2, 2 / (2 / 31)),
    }


def test_sales_add_up_to_the_loaded_facts(spark, sf0001):
    got = sell_through.product_sell_through_job(spark, sf0001).agg(F.sum("mtd_qty"), F.sum("mtd_revenue")).first()
    loaded = loading.upsert_sales_job(spark, sf0001).where("action != 'kept' and sale_date between '2026-12-01' and '2026-12-31'")
    assert tuple(got) == tuple(loaded.agg(F.sum("day_qty"), F.sum("day_revenue")).first()) and got[0] > 0
