"""Properties: title case against Python, report totals agree, partitioning does not matter."""

import os
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gudang.functions.text import title_case
from gudang.operators import cleaning as C
from gudang.plans import brand_report as BR
from gudang.plans import shop_report as SR
from gudang.sources.tables import Tables

ASCII_WORDS = st.text(alphabet=string.ascii_letters + string.digits + " -'./&", min_size=1, max_size=30)


@settings(max_examples=1, deadline=None)
@given(st.lists(ASCII_WORDS, min_size=50, max_size=200))
def test_title_case_matches_python_on_ascii(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", title_case("w").alias("t")).collect():
        assert r.t == r.w.title(), r


def test_shop_and_brand_totals_agree_before_rounding(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, tables_dir)
    shop_total = SR.shop_grand_total(t.fact_sales, t.dim_brand, BR.REPORT_DATE).where("brand IS NULL").first()
    brand_total = BR.brand_report_job(spark, tables_dir).where("is_total").first()
    assert shop_total.day_revenue == brand_total.day_revenue
    assert shop_total.mtd_revenue == brand_total.mtd_revenue
    detail = SR.shop_grand_total(t.fact_sales, t.dim_brand, BR.REPORT_DATE).where("brand IS NOT NULL")
    assert detail.agg(F.sum("mtd_revenue")).first()[0] == shop_total.mtd_revenue


def test_batches_do_not_depend_on_partitioning(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, tables_dir)
    rows = lambda batch: sorted(map(str, batch.collect()))
    base = rows(C.prepare_sales_batch(t.sales_extract, t.upload_requests))
    assert base
    for n in (1, 7, 31):
        shuffled = C.prepare_sales_batch(t.sales_extract.repartition(n, F.rand(n)), t.upload_requests)
        assert rows(shuffled) == base
