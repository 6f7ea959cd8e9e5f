"""Forecasts for rare sales: by hand, and on days held back."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gudang.plans import slow_sellers
from gudang.sources.tables import DIM_BRAND, DIM_STORE, Tables

FACTS = "sale_date date, store_id long, brand_id long, day_qty long"


def test_weights_halve_with_age(spark):
    day = dt.date(2026, 1, 1)
    facts = spark.createDataFrame([(day, 1, 1, 7), (day + dt.timedelta(1), 1, 1, 2), (day + dt.timedelta(2), 1, 1, 1000)], FACTS)
    got = facts.agg(slow_sellers.expected(day + dt.timedelta(1), day, 1), slow_sellers.expected(day + dt.timedelta(1), day, float("inf"))).first()
    assert got == (pytest.approx(14 * (7 / 2 + 2) / 1.5), pytest.approx(14 * 9 / 2))


def test_odd_pairs_and_no_facts(spark):
    stores, brands = spark.createDataFrame([(1, 70, "A")], DIM_STORE), spark.createDataFrame([(1, "HP"), (2, "Asus"), (3, "Acer")], DIM_BRAND)
    day = dt.date(2026, 1, 1)
    # One brand only had returns, one only sold in the last days; store 9 is unknown.
    facts = [(day, 1, 1, -3), (day + dt.timedelta(40), 1, 2, 4), (day, 1, 3, None), (day, 9, 1, 5)]
    got = {r.brand: tuple(r)[2:] for r in slow_sellers.slow_seller_forecast(spark.createDataFrame(facts, FACTS), stores, brands).collect()}
    assert got["HP"] == (0, 0.0, 0.0) and got["Acer"] == (0, 0.0, 0.0) and got["Asus"][:2] == (4, 0.0) and got["Asus"][2] > 0 and len(got) == 3
    assert slow_sellers.slow_seller_forecast(spark.createDataFrame([], FACTS), stores, brands).count() == 0


def test_better_than_no_forecast_and_blind_to_the_days_held_back(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = slow_sellers.slow_seller_forecast(t.fact_sales, t.dim_store, t.dim_brand).collect()
    first, last = t.fact_sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    cutoff = last - dt.timedelta(14)
    mean = slow_sellers.slow_seller_forecast(t.fact_sales.where(F.col("sale_date") <= cutoff), t.dim_store, t.dim_brand)
    blind = {(r.id_store, r.brand): r.forecast_qty for r in mean.collect()}
    error = lambda forecast: sum((forecast(r) - r.actual_qty) ** 2 for r in rows) ** 0.5
    assert error(lambda r: r.backtest_qty) < 0.9 * error(lambda r: 0)
    assert all(r.backtest_qty == pytest.approx(blind.get((r.id_store, r.brand), 0.0)) for r in rows)
