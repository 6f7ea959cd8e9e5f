import os

from pyspark.sql import functions as F

from gudang.plans.loading import Warehouse, evolve_tables
from gudang.sources.tables import read_table


def test_a_new_warehouse_reads_the_stored_tables_where_they_are(spark, sf0001, tmp_path):
    wh = Warehouse.create_from(spark, sf0001, f"{tmp_path}/warehouse")
    for name in ("dim_store", "dim_brand", "fact_sales", "fact_stock", "upload_log"):
        assert wh.read(name).count() == read_table(spark, sf0001, name).count() > 0
    assert os.listdir(f"{tmp_path}/warehouse") == ["_base"]


def test_only_days_with_old_stock_rows_are_rewritten(spark, sf0001, tmp_path):
    evolve_tables(Warehouse.create_from(spark, sf0001, f"{tmp_path}/warehouse"))
    stored = read_table(spark, sf0001, "fact_stock")
    days = {str(r[0]) for r in stored.where("error_new_units is null").select("stock_date").distinct().collect()}
    assert {p.name.split("=")[1] for p in tmp_path.glob("warehouse/fact_stock/stock_date=*")} == days
    now = Warehouse(spark, f"{tmp_path}/warehouse").read("fact_stock")
    want = stored.withColumn("error_new_units", F.coalesce("error_new_units", F.lit(0)).cast("long"))
    assert sorted(map(str, now.collect())) == sorted(map(str, want.collect()))
