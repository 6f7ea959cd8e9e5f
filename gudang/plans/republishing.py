"""Issuing past brand reports again after late and re-sent files have changed them."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gudang.operators.merges import SALES_MEASURES, STOCK_MEASURES
from gudang.plans.analytics import brand_report_history
from gudang.plans.brand_report import SALES_MEASURES as REPORT_SALES, STOCK_MEASURES as REPORT_STOCK
from gudang.plans.dashboard import replace_brand_reports
from gudang.plans.loading import Warehouse, load_folder
from gudang.plans.periods import Windows
from gudang.session import store, work_folder
from gudang.sources.tables import Tables

SHOWN = ("day_revenue", "mtd_qty", "mtd_revenue", "sp_revenue", "stock_volume")


def changed_days(before: DataFrame, after: DataFrame, day: str, measures: tuple[str, ...]) -> list[dt.date]:
    """Days on which a brand's totals or its number of facts differ between two states of a fact table."""
    columns = [day, "brand_id", *measures]
    signed = before.select(*columns, F.lit(-1).alias("sign")).union(after.select(*columns, F.lit(1).alias("sign")))
    gaps = [F.sum(F.coalesce(m, F.lit(0)) * F.col("sign")) for m in measures]
    totals = signed.groupBy(day, "brand_id").agg(F.sum("sign").alias("gap"), *[g.alias(f"gap_{m}") for g, m in zip(gaps, measures)])
    differs = F.greatest(F.abs("gap"), *[F.ceil(F.abs(f"gap_{m}")) for m in measures]) > 0
    # One value for each day: bounded by the calendar.
    return sorted(r[0] for r in totals.where(differs).select(day).distinct().collect())


def affected_dates(sales_days: list[dt.date], stock_days: list[dt.date], first: dt.date, last: dt.date) -> list[dt.date]:
    """Report dates from ``first`` to ``last`` that read one of the given days (sorted).

    A report reads the sales of its month so far and of the same days of the
    month before, and the stock of its own date.
    """
    def any_within(start: dt.date, end: dt.date) -> bool:
        i = bisect_left(sales_days, start)
        return i < len(sales_days) and sales_days[i] <= end

    dates = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    spans = [(d, Windows(d)) for d in dates]
    return [d for d, w in spans if d in stock_days or any_within(w.mtd_start, d) or any_within(w.sp_start, w.sp_end)]


def republish_stale_reports(before: Tables, wh: Warehouse, out_dir: str) -> DataFrame:
    """Issue again each past brand report that the warehouse's loads have made wrong.

    ``before`` holds the tables as they were when the reports were issued.
    Reports later than its last sale are new, not stale.  From the facts that
    changed follow the dates whose reports may differ; only those are computed,
    and only those that do differ are written, each replacing its earlier run.
    Returns every row that is new or has another quantity, revenue or stock,
    with its old figures (null if the brand had no row) and new ones.
    """
    folder = work_folder(wh.spark, "republishing")
    facts = {name: wh.read(name) for name in ("fact_sales", "fact_stock")}

    def changed(name: str, day: str, measures: tuple[str, ...]) -> list[dt.date]:
        loaded = F.col(day).isin(wh.loaded_days(name))
        return changed_days(getattr(before, name).where(loaded), facts[name].where(loaded), day, measures)

    old_first, last = before.fact_sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    dates = []
    if last:
        first = facts["fact_sales"].agg(F.min("sale_date")).first()[0]
        dates = affected_dates(changed("fact_sales", "sale_date", SALES_MEASURES), changed("fact_stock", "stock_date", STOCK_MEASURES), first, last)
        # The history itself may begin earlier now; each of its days has a report.
        dates = sorted({*dates, *[first + dt.timedelta(n) for n in range((old_first - first).days)]})
    new = store(brand_report_history(*facts.values(), wh.read("dim_brand"), dates), f"{folder}/new")
    old = brand_report_history(before.fact_sales, before.fact_stock, before.dim_brand, dates)

    key, measures = ["report_date", "brand", "is_total"], [*REPORT_SALES, *REPORT_STOCK]
    both = new.join(old.select(*key, F.struct(*measures).alias("old")), key, "left")
    rows = both.where(~F.struct(*measures).eqNullSafe(F.col("old")))
    shown = [c for m in SHOWN for c in (F.col(f"old.{m}").alias(f"old_{m}"), F.col(m).alias(f"new_{m}"))]
    changes = store(rows.select(*key, *shown), f"{folder}/changes")

    stale = [r[0] for r in changes.select("report_date").distinct().collect()]
    if stale:
        replace_brand_reports(new.where(F.col("report_date").isin(stale)), out_dir)
    return changes


def republish_stale_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's queue into a new warehouse, then issue the reports that it made wrong."""
    wh, _ = load_folder(spark, tables_dir)
    return republish_stale_reports(Tables(spark, tables_dir), wh, work_folder(spark, "reports"))
