"""Stock transfers between stores, by hand and against a plain loop."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

from gudang.plans import transfers
from gudang.sources.tables import DIM_BRAND, DIM_STORE, Tables

D, K = dt.date(2026, 5, 20), dt.date(2026, 5, 18)
SALES, STOCK = "sale_date date, store_id long, brand_id long, day_qty long", "stock_date date, store_id long, brand_id long, new_stock long"


def plan_by_loop(sales, stock):
    """Both arguments: {(brand, store): units}."""
    plan = []
    for brand in {b for b, _ in [*sales, *stock]}:
        stores = sorted({s for b, s in [*sales, *stock] if b == brand})
        demand = {s: max(sales.get((brand, s), 0), 0) for s in stores}
        held = {s: max(stock.get((brand, s), 0), 0) for s in stores}
        if not sum(demand.values()):
            continue
        exact = {s: Fraction(sum(held.values()) * demand[s], sum(demand.values())) for s in stores}
        target = {s: int(x) for s, x in exact.items()}
        for s in sorted(stores, key=lambda s: (target[s] - exact[s], s))[: sum(held.values()) - sum(target.values())]:
            target[s] += 1
        lack = {s: target[s] - held[s] for s in stores if target[s] > held[s]}
        for s in stores:
            for r in stores:
                units = min(held[s] - target[s], lack.get(r, 0))
                if units > 0:
                    plan.append((brand, s, r, units))
                    held[s] -= units
                    lack[r] -= units
    return sorted(plan)


def test_plan_by_hand(spark):
    stores = spark.createDataFrame([(i, 10 * i, "S") for i in (1, 2, 3, 4)], DIM_STORE)
    brands = spark.createDataFrame([(1, "HP"), (2, "Asus"), (3, "Acer")], DIM_BRAND)
    # HP: 10 units for a demand of 1, 1, 1 and 0 give targets 4, 3, 3 and 0.
    sales = [(D, 1, 1, 1), (dt.date(2026, 5, 1), 2, 1, 3), (D, 2, 1, -2), (D, 3, 1, 1), (D, 4, 1, -5), (dt.date(2026, 4, 30), 4, 1, 90), (D, 1, 3, 2), (D, 9, 1, 7)]
    stock = [(K, 1, 1, 0), (K, 2, 1, 5), (K, 4, 1, 5), (K, 3, 1, -3), (D, 1, 1, 80), (K, 1, 2, 6), (K, 2, 9, 6)]
    got = transfers.stock_transfer_plan(spark.createDataFrame(sales, SALES), spark.createDataFrame(stock, STOCK), stores, brands, D, K)
    assert got.columns == ["brand", "from_store", "to_store", "units"]
    assert sorted(map(tuple, got.collect())) == [("HP", 20, 10, 2), ("HP", 40, 10, 2), ("HP", 40, 30, 3)]


def test_plan_equals_a_loop(spark, sf0001):
    t = Tables(spark, sf0001)
    day, snapshot = dt.date(2026, 9, 30), dt.date(2026, 9, 27)
    store = {r.id: r.id_store for r in t.dim_store.collect()}
    brand = {r.id: r.brand for r in t.dim_brand.collect()}
    sales, stock = defaultdict(int), defaultdict(int)
    for r in t.fact_sales.collect():
        if day.replace(day=1) <= r.sale_date <= day and r.store_id in store and r.brand_id in brand:
            sales[brand[r.brand_id], store[r.store_id]] += r.day_qty
    for r in t.fact_stock.collect():
        if r.stock_date == snapshot and r.store_id in store and r.brand_id in brand:
            stock[brand[r.brand_id], store[r.store_id]] += r.new_stock
    expected = plan_by_loop(sales, stock)
    assert expected and sorted(map(tuple, transfers.stock_transfer_plan_job(spark, sf0001, day, snapshot).collect())) == expected
