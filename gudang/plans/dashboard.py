"""Publishing the reports and the dashboard datasets derived from them.

Published revenue is rounded to whole rupiah after totals are computed, so
rounded rows need not add up to the rounded total.  Dashboard datasets
take the published figures, as the dashboard reads the saved report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gudang.functions.measures import format_grouped, format_percent, round_half_up, rupiah_label
from gudang.functions.parse import date_lit, parse_locale_number
from gudang.plans import brand_report as BR
from gudang.plans import shop_report as SR
from gudang.plans.periods import REPORT_DATE, SNAPSHOT_DATE, as_date
from gudang.session import work_folder
from gudang.sources.tables import Tables

# Column labels of the published brand report, in order.
REPORT_LABELS = (
    "BRAND", "DAY Qty", "DAY Rev (IDR)", "MTD Qty", "MTD Rev (IDR)", "SP Qty", "SP Rev", "New",
    "Error (New)", "Display", "Stock Day", "GROWTH RATE",
)
PUBLISHED_COLUMNS = (
    "position", "brand", "day_qty", "day_rev", "mtd_qty", "mtd_rev", "sp_qty", "sp_rev", "new", "error_new",
    "display", "stock_day", "growth_rate",
)
LABEL_OF = dict(zip(
    ("brand", "day_qty", "day_rev", "mtd_qty", "mtd_rev", "sp_qty", "sp_rev", "new", "error_new", "display",
     "stock_day", "growth_rate"),
    REPORT_LABELS,
))
TOP_STORES = 15


class SnapshotMissing(RuntimeError):
    """No stock row has the snapshot date a report requires."""


def published_brand_report(report: DataFrame, *keys: str) -> DataFrame:
    """Brand report as published: revenue rounded to whole rupiah, stock volume dropped, ``keys`` kept."""
    return report.select(
        *keys, "position", "brand", "is_total", "day_qty",
        round_half_up("day_revenue").alias("day_rev"), "mtd_qty",
        round_half_up("mtd_revenue").alias("mtd_rev"), "sp_qty",
        round_half_up("sp_revenue").alias("sp_rev"),
        F.col("new_stock").alias("new"), F.col("error_new_units").alias("error_new"),
        F.col("demo_units").alias("display"), F.col("stock_days").alias("stock_day"), "growth_rate",
    )


def labelled(published: DataFrame) -> DataFrame:
    """The published report with its display labels, in position order."""
    return published.orderBy("position").select(*[F.col(c).alias(LABEL_OF[c]) for c in LABEL_OF])


def replace_brand_reports(reports: DataFrame, out_dir: str) -> None:
    """Save the brand reports of many dates at once, each with ``report_date``, as ``publish_reports`` saves one.

    A report replaces the one saved for its date; those of other dates stay.
    """
    published = published_brand_report(reports, "report_date")
    # One task writes a date's report: one row for each brand, in order.
    dated = published.repartition("report_date").sortWithinPartitions("report_date", "position")
    (
        dated.select("report_date", *[F.col(c).alias(LABEL_OF[c]) for c in LABEL_OF])
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
        .partitionBy("report_date").csv(os.path.join(out_dir, "brand_report"))
    )


def snapshot_exists_on(fact_stock: DataFrame, k) -> bool:
    return not fact_stock.where(F.col("stock_date") == date_lit(as_date(k))).isEmpty()


def publish_reports(
    fact_sales, fact_stock, dim_store, dim_brand, d, k, out_dir: str, require_snapshot: bool = False
) -> DataFrame:
    """Build, round, label and save both reports for (D, K); return the published brand report.

    Files go to ``<out_dir>/brand_report/report_date=<D>`` and ``<out_dir>/shop_report/<D>``
    as CSV with the display labels; a later run for the same date overwrites them.
    Files of a report, read by name, hold its rows in position order.
    With ``require_snapshot`` a missing snapshot fails before anything is written.
    """
    d, k = as_date(d), as_date(k)
    if require_snapshot and not snapshot_exists_on(fact_stock, k):
        raise SnapshotMissing(f"no stock snapshot on {k.isoformat()}")
    report = BR.brand_report(fact_sales, fact_stock, dim_brand, d, k)
    published = published_brand_report(report)
    labelled(published).write.mode("overwrite").option("header", True).csv(
        os.path.join(out_dir, "brand_report", f"report_date={d.isoformat()}")
    )
    shop = SR.shop_report(fact_sales, dim_store, dim_brand, d)
    wide = SR.shop_matrix_wide(shop, rounded=True).orderBy("is_total", "store_position")
    wide.drop("is_total", "store_position", "id_store").withColumnRenamed("store_name", "STORE NAME").write.mode(
        "overwrite"
    ).option("header", True).csv(os.path.join(out_dir, "shop_report", d.isoformat()))
    return published


def format_report(published: DataFrame) -> DataFrame:
    """Display text of every cell: growth as ``12,34%``, numbers grouped with dots."""
    cols = [F.coalesce(F.col("brand"), F.lit("")).alias("BRAND")]
    for c, label in LABEL_OF.items():
        if c == "brand":
            continue
        text = format_percent(c) if c == "growth_rate" else format_grouped(c)
        cols.append(text.alias(label))
    return published.select(*cols)


def report_cells(published: DataFrame) -> DataFrame:
    """Every formatted cell except BRAND and GROWTH RATE as (brand, label, text)."""
    formatted = format_report(published)
    labels = [lbl for lbl in REPORT_LABELS if lbl not in ("BRAND", "GROWTH RATE")]
    return formatted.unpivot("BRAND", labels, "label", "text").withColumnRenamed("BRAND", "brand")


def parse_report_cells(published: DataFrame) -> DataFrame:
    """Numbers read back from the formatted report, as the dashboard re-reads it."""
    cells = report_cells(published)
    return cells.withColumn("value", parse_locale_number("text"))


def kpi_summary(published: DataFrame) -> DataFrame:
    """Headline figures from the total row of the published brand report."""
    total = published.where("is_total")
    return total.select(
        F.col("day_rev").alias("day_revenue"),
        F.col("mtd_rev").alias("mtd_revenue"),
        "mtd_qty",
        (F.col("new") + F.col("error_new") + F.col("display")).alias("stock_units"),
        (F.col("growth_rate") * 100).alias("growth_percent"),
        rupiah_label("day_rev").alias("day_label"),
        rupiah_label("mtd_rev").alias("mtd_label"),
    )


def stock_composition(report: DataFrame) -> DataFrame:
    """Units per brand and stock type, brands ranked by total units (one row per brand ranked)."""
    details = report.where(~F.col("is_total")).select(
        "brand", "new_stock", "error_new_units", "demo_units",
        (F.col("new_stock") + F.col("error_new_units") + F.col("demo_units")).alias("brand_units"),
    )
    ranked = details.withColumn(
        "brand_rank",
        F.row_number().over(Window.orderBy(F.col("brand_units").desc(), F.col("brand").asc())),
    )
    long = ranked.select(
        "brand", "brand_units", "brand_rank",
        F.explode(F.array(
            F.struct(F.lit("New").alias("stock_type"), F.col("new_stock").alias("units")),
            F.struct(F.lit("Error (New)").alias("stock_type"), F.col("error_new_units").alias("units")),
            F.struct(F.lit("Display").alias("stock_type"), F.col("demo_units").alias("units")),
        )).alias("s"),
    )
    return long.select("brand", "s.stock_type", "s.units", "brand_units", "brand_rank")


def top_stores(shop: DataFrame, n: int = TOP_STORES) -> DataFrame:
    """The ``n`` stores with the largest published month-to-date revenue, with labels.

    ``orderBy(...).limit(n)`` plans as a distributed top-k; only ``n`` rows
    are ranked afterwards.
    """
    stores = shop.where(F.col("row_kind") == "store_total").select(
        "id_store", "store_name", "store_position", round_half_up("mtd_revenue").alias("mtd_revenue")
    )
    top = stores.orderBy(F.col("mtd_revenue").desc(), F.col("store_position").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("mtd_revenue").desc(), F.col("store_position").asc()))
    return top.select(
        rank.alias("rank"), "id_store", "store_name", "mtd_revenue", rupiah_label("mtd_revenue").alias("label")
    )


def brand_revenue_series(published: DataFrame) -> DataFrame:
    details = published.where(~F.col("is_total"))
    rank = F.row_number().over(Window.orderBy(F.col("mtd_rev").desc(), F.col("brand").asc()))
    return details.select("brand", "mtd_rev", rupiah_label("mtd_rev").alias("label"), rank.alias("rank"))


def brand_growth_series(report: DataFrame) -> DataFrame:
    details = report.where(~F.col("is_total")).select("brand", (F.col("growth_rate") * 100).alias("growth_percent"))
    rank = F.row_number().over(Window.orderBy(F.col("growth_percent").desc(), F.col("brand").asc()))
    return details.select(
        "brand", "growth_percent", (F.col("growth_percent") >= 0).alias("non_negative"), rank.alias("rank")
    )


SPLIT_MEASURES = ("day_rev", "mtd_rev", "mtd_qty", "new", "error_new", "display", "growth_rate")


def split_total_rows(published: DataFrame) -> DataFrame:
    """Detail rows, plus exactly one total: the marked total row, else the sum of the details.

    The total is found by its ``is_total`` flag, never by its name, so a
    brand called 'Grand Total' stays a detail row.
    """
    details = published.where(~F.col("is_total")).select(F.lit("detail").alias("part"), "brand", *SPLIT_MEASURES)
    marked = published.where("is_total").select(F.lit("total").alias("part"), "brand", *SPLIT_MEASURES)
    summed = published.agg(
        F.count_if("is_total").alias("n_total"),
        *[F.sum(F.when(~F.col("is_total"), F.col(m))).alias(m) for m in SPLIT_MEASURES],
    )
    fallback = summed.where("n_total = 0").select(
        F.lit("total").alias("part"), F.lit(None).cast("string").alias("brand"),
        *[F.coalesce(F.col(m), F.lit(0)).cast(published.schema[m].dataType).alias(m) for m in SPLIT_MEASURES],
    )
    return details.unionByName(marked).unionByName(fallback)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def publish_reports_job(
    spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE,
    out_dir: str | None = None, require_snapshot: bool = False,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    out_dir = out_dir or work_folder(spark, "reports")
    published = publish_reports(
        t.fact_sales, t.fact_stock, t.dim_store, t.dim_brand, report_date, snapshot_date, out_dir, require_snapshot
    )
    return published.select(*PUBLISHED_COLUMNS)


def _published(spark, tables_dir, d, k):
    t = Tables(spark, tables_dir)
    return published_brand_report(BR.brand_report(t.fact_sales, t.fact_stock, t.dim_brand, d, k))


def format_report_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    """The published brand report as display text."""
    return format_report(_published(spark, tables_dir, report_date, snapshot_date))


def kpi_summary_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return kpi_summary(_published(spark, tables_dir, report_date, snapshot_date))


def stock_composition_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return stock_composition(BR.brand_report_job(spark, tables_dir, report_date, snapshot_date))


def top_stores_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE):
    return top_stores(SR.shop_report_job(spark, tables_dir, report_date))


def brand_revenue_series_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return brand_revenue_series(_published(spark, tables_dir, report_date, snapshot_date))


def brand_growth_series_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return brand_growth_series(BR.brand_report_job(spark, tables_dir, report_date, snapshot_date))


def split_total_rows_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return split_total_rows(_published(spark, tables_dir, report_date, snapshot_date))


def parse_locale_number_job(spark: SparkSession, tables_dir: str, report_date=REPORT_DATE, snapshot_date=SNAPSHOT_DATE):
    return parse_report_cells(_published(spark, tables_dir, report_date, snapshot_date))
