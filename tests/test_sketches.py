"""Approximate aggregates against exact computations on the same rows."""

import os

from pyspark.sql import functions as F

from gudang.operators import cleaning as C
from gudang.plans import extracts as X
from gudang.sources.tables import Tables


def test_distinct_products_within_five_percent(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, tables_dir)
    kept = C.kept_sales_lines(t.sales_extract, t.upload_requests)
    exact = kept.groupBy("brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("product_code") != "", F.col("product_code"))).alias("exact"),
    )
    got = X.approx_distinct_products_job(spark, tables_dir).join(exact, "brand").collect()
    assert got
    for r in got:
        assert r.exact_lines == r.lines
        assert abs(r.distinct_products - r.exact) <= 0.05 * r.exact, r
