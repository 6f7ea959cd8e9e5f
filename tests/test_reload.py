"""A reload sequence on one day and one store, with hand-built extract lines."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from gudang.operators.requests import SALES_HEADERS
from gudang.plans import loading as Lo
from gudang.sources.tables import (
    DIM_BRAND, DIM_STORE, FACT_SALES, FACT_STOCK, SALES_EXTRACT, STOCK_EXTRACT, UPLOAD_LOG, UPLOAD_REQUESTS,
)


def _line(f, row, brand, qty, store="Store One", main="Laptop"):
    return (f, row, "23/07/2026", "1", store, main, "Laptop", "P", "Laptop x", brand, "New", "Store sale", str(qty), "100")


def test_reload_sequence(spark):
    lines = [
        _line("f1.csv", 1, "Asus", 2), _line("f1.csv", 2, "HP", 1),
        _line("f3.csv", 1, "Asus", 5, store="Store Renamed"), _line("f3.csv", 2, "dell", 3, store="Store Renamed"),
        _line("f4.csv", 1, "Asus", 9, main="Mouse"),
        _line("f5.csv", 1, "Asus", 7),
    ]
    sales = spark.createDataFrame(lines, SALES_EXTRACT)
    t0 = dt.datetime(2026, 7, 24, tzinfo=dt.timezone.utc)
    full, short = list(SALES_HEADERS), [h for h in SALES_HEADERS if h != "REVENUE"]
    reqs = spark.createDataFrame([
        (1, "f1.csv", "sales", "a", t0, None, full),
        (2, "f1.csv", "sales", "a", t0 + dt.timedelta(hours=1), None, full),
        (3, "f3.csv", "sales", "b", t0 + dt.timedelta(hours=2), None, full),
        (4, "f4.csv", "sales", "c", t0 + dt.timedelta(hours=3), None, full),
        (5, "f5.csv", "sales", "d", t0 + dt.timedelta(hours=4), None, short),
    ], UPLOAD_REQUESTS)
    folder = tempfile.mkdtemp()
    wh = Lo.Warehouse(spark, folder)
    for name, schema in (("dim_store", DIM_STORE), ("dim_brand", DIM_BRAND)):
        spark.createDataFrame([], schema).write.parquet(wh.path(name))
    for name, schema in (("fact_sales", FACT_SALES), ("fact_stock", FACT_STOCK)):
        part = Lo.PARTITION_OF[name]
        spark.createDataFrame([], schema).write.partitionBy(part).parquet(wh.path(name))
    spark.createDataFrame([], UPLOAD_LOG).withColumn("load_run", F.lit("initial")).write.partitionBy(
        "load_run").parquet(wh.path("upload_log"))
    runs = Lo.process_queue(spark, wh, reqs, sales, spark.createDataFrame([], STOCK_EXTRACT), requests_per_run=1)
    outcomes = {r.request_id: r for r in Lo.run_outcomes(wh, runs).collect()}
    assert [(outcomes[i].rows_inserted, outcomes[i].rows_updated) for i in (1, 2, 3, 4)] == [(2, 0), (0, 2), (1, 1), (0, 0)]
    assert outcomes[4].status == "success" and outcomes[4].upload_date is None
    assert outcomes[5].status == "failed" and outcomes[5].error_message == "Missing required columns: REVENUE"
    facts = {r.brand: r.day_qty for r in Lo.facts_with_natural_keys(wh, "fact_sales").collect()}
    assert facts == {"Asus": 5, "HP": 1, "Dell": 3}
    assert [r.store_name for r in wh.read("dim_store").collect()] == ["Store Renamed"]
    assert wh.read("upload_log").count() == 5
