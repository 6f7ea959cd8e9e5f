"""Files that land before their request load once it has come."""

import os

from pyspark.sql import functions as F

from gudang.plans import loading as Lo
from gudang.sources.tables import SCHEMAS, Tables
from gudang.streaming.ingest import ingest_stream, read_live_totals


def test_a_file_waits_for_its_request(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    named = t.upload_requests.where("upload_type = 'sales' and size(header) >= 12").groupBy("file_name").agg(F.min("request_id").alias("id")).orderBy("file_name").limit(2).collect()
    (early, _), (other, _) = named
    requests = t.upload_requests.where(F.col("request_id").isin([r.id for r in named]))
    place = lambda name: str(tmp_path / name)
    for i, files in enumerate(([early, other], ["nobody asks for this"])):
        lines = t.sales_extract.where(F.col("source_file").isin(files)) if i == 0 else t.sales_extract.limit(5).withColumn("source_file", F.lit(files[0]))
        lines.coalesce(1).write.mode("append").parquet(place("landing"))

    queue = place("queue")
    wh = Lo.Warehouse.create_from(spark, sf0001, place("warehouse"))
    read = lambda: spark.read.schema(SCHEMAS["upload_requests"]).parquet(queue)
    run = lambda: ingest_stream(spark, wh, place("landing"), read, "sales", place("checkpoint"), live_totals_dir=place("live")).awaitTermination()
    facts = lambda w: {tuple(r) for r in Lo.facts_with_natural_keys(w, "fact_sales").collect()}

    def batch_load(queue, name):
        done = Lo.Warehouse.create_from(spark, sf0001, place(name))
        Lo.process_queue(spark, done, queue, t.sales_extract, t.stock_extract)
        return facts(done)

    requests.where(F.col("file_name") == other).write.parquet(queue)
    run()
    assert facts(wh) == batch_load(requests.where(F.col("file_name") == other), "one")
    # No file lands after this request, and a further start loads nothing twice.
    requests.where(F.col("file_name") == early).write.mode("append").parquet(queue)
    run()
    both = facts(wh)
    assert both == batch_load(requests.orderBy(F.col("file_name") == early), "both") and len(both) > 0
    run()
    assert facts(wh) == both and wh.runs().where("state = 'published'").count() == 2
    live = {(r.sale_date, r.brand): r.qty for r in read_live_totals(spark, place("live")).collect()}
    want: dict = {}
    for day, _, brand, qty, _ in both:
        want[day, brand] = want.get((day, brand), 0) + qty
    assert live == want and os.path.isdir(wh.path("_waiting/sales"))
