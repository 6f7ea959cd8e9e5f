"""One brand per product code, on hand-made lines and against plain counting."""

import datetime as dt
from collections import Counter, defaultdict

from gudang.operators.cleaning import kept_sales_lines, typed_stock_lines
from gudang.operators.requests import SALES_HEADERS, STOCK_HEADERS
from gudang.plans import product_brands
from gudang.sources.tables import SALES_EXTRACT, STOCK_EXTRACT, UPLOAD_REQUESTS, Tables


def test_sales_lines_settle_the_brand(spark):
    sold = lambda row, code, brand, file="a", kind="Laptop": (file, row, "3/12/2026", "7", "S", kind, kind, code, "", brand, "", "", "1", "9")
    held = lambda row, code, name, qty="2", store="7": ("s", row, store, "S", "Laptop", "Laptop", "", code, name, "2-Used", qty, "")
    sales = [
        sold(1, "X", "asus"), sold(2, " X ", "Asus"), sold(2, " X ", "Asus"), sold(3, "X", "HP"), sold(4, "X", None), sold(5, "X", None), sold(6, "X", "unknown"),
        sold(7, "tie", "HP"), sold(8, "tie", "Acer"), sold(9, "blind", None), sold(10, " ", "HP"), sold(11, None, "HP"), sold(12, "bag", "HP", kind="Bag"),
        sold(1, "X", "HP", "bad"), sold(2, "X", "HP", "bad"), sold(13, "x", "Dell"),
    ]
    stock = [
        held(1, "X", "Laptop Gaming Asus"), held(2, "X", "Laptop Asus", "5"), held(3, "X", "Laptop HP", None), held(4, "blind", "Laptop Dell A"), held(5, "blind", "mouse", "3"),
        held(6, "new", "mouse"), held(7, "X", "Laptop HP", "50", store=None),
    ]
    at = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
    requests = [(1, "a", "sales", None, at, None, list(SALES_HEADERS)), (2, "bad", "sales", None, at, None, ["DATE"]), (3, "s", "stock", None, at, None, list(STOCK_HEADERS))]
    got = product_brands.product_brand_master(spark.createDataFrame(sales, SALES_EXTRACT), spark.createDataFrame(stock, STOCK_EXTRACT), spark.createDataFrame(requests, UPLOAD_REQUESTS))
    assert got.columns == ["product_code", "brand", "sales_lines", "stock_lines", "misread_lines", "misread_units"]
    assert {tuple(r) for r in got.collect()} == {
        ("X", "Asus", 6, 3, 2, 2), ("tie", "Acer", 2, 0, 0, 0), ("blind", "Dell", 1, 2, 1, 3), ("new", "UNKNOWN", 0, 1, 0, 0), ("x", "Dell", 1, 0, 0, 0),
    }


def test_equals_plain_counting(spark, sf0001):
    t = Tables(spark, sf0001)
    sales, stock = defaultdict(Counter), defaultdict(Counter)
    for r in kept_sales_lines(t.sales_extract, t.upload_requests).collect():
        sales[(r.product_code or "").strip()][r.brand] += 1
    bad = {r.file_name for r in t.upload_requests.where("upload_type = 'stock'").collect() if set(STOCK_HEADERS) - set(r.header)}
    units, seen = defaultdict(Counter), set()
    for r in typed_stock_lines(t.stock_extract, extra=("product_code",)).where("kept").collect():
        if r.source_file not in bad and (r.source_file, r.source_row) not in seen:
            seen.add((r.source_file, r.source_row))
            code = (r.product_code or "").strip()
            stock[code][r.brand] += 1
            units[code][r.brand] += r.qty
    expected = set()
    for code in (set(sales) | set(stock)) - {""}:
        known = [{b: n for b, n in side[code].items() if b.upper() != "UNKNOWN"} for side in (sales, stock)]
        votes = known[0] or known[1] or {"UNKNOWN": 1}
        brand = min(votes, key=lambda b: (-votes[b], b))
        wrong = [b for b in stock[code] if b != brand]
        expected.add((code, brand, sum(sales[code].values()), sum(stock[code].values()), sum(stock[code][b] for b in wrong), sum(units[code][b] for b in wrong)))
    got = product_brands.product_brand_master_job(spark, sf0001).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
