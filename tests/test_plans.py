"""Plan checks: filters reach the scan, columns are pruned, no Python in the hot path."""

import contextlib
import io
import os

from gudang.plans import brand_report as BR
from gudang.plans import extracts as X
from gudang.plans import shop_report as SR


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_brand_report_pushes_date_range_and_prunes_columns(spark):
    plan = _plan(BR.brand_report_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2026-08-01)" in plan and "LessThanOrEqual(sale_date,2026-09-30)" in plan
    assert "EqualTo(stock_date,2026-09-27)" in plan
    assert "ReadSchema: struct<sale_date:date,brand_id:bigint,day_qty:bigint,day_revenue:decimal(18,2)>" in plan
    assert "BroadcastExchange" in plan
    assert "EvalPython" not in plan


def test_shop_report_scans_only_the_month(spark):
    plan = _plan(SR.shop_report_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2026-09-01)" in plan and "EvalPython" not in plan


def test_cleaning_has_no_python_stage(spark):
    plan = _plan(X.prepare_sales_batch_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # Partial aggregation before the shuffle of the batch keys.
    assert plan.count("HashAggregate") >= 2


def test_copies_of_lines_are_found_without_sorting(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (X.prepare_sales_batch_job, X.prepare_stock_batch_job):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        by_line = [step for step in plan.splitlines() if "Aggregate(key" in step and "source_row" in step.split("functions=")[0]]
        assert by_line and all("HashAggregate" in step for step in by_line)
