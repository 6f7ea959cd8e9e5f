"""Exact medians against the standard library, and misread revenue on made-up lines."""

import random
import statistics
from decimal import Decimal

import pytest

from gudang.operators import medians
from gudang.plans.revenue_checks import suspect_revenue_lines
from gudang.sources.tables import SALES_EXTRACT, UPLOAD_REQUESTS


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_medians(spark, monkeypatch, ranges):
    monkeypatch.setattr(medians, "RANGES", ranges)
    r = random.Random(ranges)
    groups = {"one": [5.0], "two": [1.0, 2.0], "hot": [r.choice([r.random(), 3.0]) for _ in range(4001)], "even": [float(i) for i in range(1000)], "equal": [2.0] * 50, "pair": [1.0, 1.0, 4.0, 4.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    r.shuffle(rows)
    got = medians.exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v").collect()
    assert {x.k: x.median for x in got} == {k: statistics.median(v) for k, v in groups.items()}


def test_misread_revenue_is_listed(spark):
    def line(row, code, quantity, revenue, category="Laptop"):
        return "a.csv", row, "3/7/2026", "7", "Shop", category, "Laptop", code, "x", "hp", "New", "Store sale", quantity, revenue

    lines = [line(1, "P1", "1", "1000000"), line(2, " P1 ", "2", "2200000"), line(3, "P1", "1", "1,000,000"), line(4, "P1", "-1", "-1000.000")]
    lines += [line(5, "P1", "0", "7"), line(6, "p1", "1", "5"), line(7, None, "1", "0"), line(8, "  ", "1", "0"), line(9, "P1", "1", "1", "Phone")]
    lines += [line(10, "P2", "1", None), line(11, "P2", "1", "0"), line(12, "P2", "1", "9"), line(13, "P1", "1", "1000000"), line(3, "P1", "1", "1,000,000")]
    got = suspect_revenue_lines(spark.createDataFrame(lines, SALES_EXTRACT), spark.createDataFrame([], UPLOAD_REQUESTS)).collect()
    # Prices of P1: 0, 1000, 1000000 twice, 1100000.
    want = [(3, "1,000,000", 1, Decimal("0.00"), 1e6, 1e6), (4, "-1000.000", -1, Decimal("-1000.00"), 1e6, -999_000.0)]
    assert sorted((r.source_row, r.raw_revenue, r.qty, r.revenue, r.typical_unit, r.revenue_gap) for r in got) == want
    assert {r.product_code for r in got} == {"P1"}
