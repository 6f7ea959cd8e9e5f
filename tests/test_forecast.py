"""Demand forecast: held-out accuracy and a brute-force weekday profile."""

import datetime as dt
import os
from decimal import Decimal

from gudang.plans import forecast as FC
from gudang.sources.tables import FACT_SALES, Tables


def test_beats_zero_forecast_on_held_out_weeks(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rmse, zero_rmse = FC.forecast_error(t.fact_sales, dt.date(2026, 9, 16), horizon=14)
    assert rmse < zero_rmse


def test_profile_and_clipping_by_hand(spark):
    ts = dt.datetime(2026, 1, 1)
    cutoff = dt.date(2026, 3, 1)  # a Sunday
    rows = [
        # Store 1 / brand 1 sells 4 every Sunday of the last two weeks, returns 2 on one Monday.
        (1, cutoff, 1, 1, 4, Decimal("1")), (2, cutoff - dt.timedelta(days=7), 1, 1, 4, Decimal("1")),
        (3, cutoff - dt.timedelta(days=6), 1, 1, -2, Decimal("-1")),
        # Outside the two-week window: ignored.
        (4, cutoff - dt.timedelta(days=14), 1, 1, 100, Decimal("1")),
    ]
    sales = spark.createDataFrame([(*r, ts, None) for r in rows], FACT_SALES)
    fc = {r.forecast_date: r.forecast_qty for r in FC.forecast_demand(sales, cutoff, horizon=7, weeks=2).collect()}
    assert len(fc) == 7
    # Level 6/14 a day; the brand sells on Sundays (factor 8*7/6) and nets a return on Mondays.
    assert abs(fc[dt.date(2026, 3, 8)] - 4.0) < 1e-9
    assert fc[dt.date(2026, 3, 2)] == 0.0  # Monday: negative, clipped to 0
    assert fc[dt.date(2026, 3, 3)] == 0.0  # Tuesday: the brand never sells then


def test_forecast_beats_month_average_rate_held_out(spark):
    from pyspark.sql import functions as F

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    acc = FC.forecast_accuracy(t.fact_sales, t.dim_brand)
    sse = acc.agg(
        F.sum(F.col("rmse_forecast") ** 2 * F.col("days")).alias("f"),
        F.sum(F.col("rmse_zero") ** 2 * F.col("days")).alias("z"),
        F.sum(F.col("rmse_month_average") ** 2 * F.col("days")).alias("m"),
    ).first()
    assert sse.f < sse.z and sse.f < sse.m
    # The zero-forecast error is the root mean square of the actual quantities: check one brand by hand.
    row = acc.orderBy("brand").first()
    cutoff = row.cutoff
    brand_id = t.dim_brand.where(F.col("brand") == row.brand).first().id
    held = t.fact_sales.where(
        (F.col("brand_id") == brand_id)
        & F.col("sale_date").between(cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=14))
    ).groupBy("store_id", "sale_date").agg(F.sum("day_qty").alias("q")).collect()
    expected = (sum(r.q ** 2 for r in held) / row.days) ** 0.5
    assert abs(expected - row.rmse_zero) < 1e-9
