"""Pure warehouse merges: ``(current tables, queued batches) -> next tables``.

Requests are applied in queue order (``seq``).  Instead of looping over
files, the order is kept with per-key windows: for each natural key the
last request holding it decides its values, and the first request holding
it inserts it when the warehouse did not have it; every other request
holding it updates it.  That gives the counts and the final state a
one-file-at-a-time loader would produce, in a few shuffles on fine keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALES_KEY = ("sale_date", "id_store", "brand")
STOCK_KEY = ("stock_date", "id_store", "brand")
SALES_MEASURES = ("day_qty", "day_revenue")
STOCK_MEASURES = ("new_stock", "error_new_units", "demo_units", "stock_volume")
# Parts in which the new facts of one date are numbered.
ID_BUCKETS = 64


def request_batches(batch: DataFrame, requests: DataFrame, upload_type: str) -> DataFrame:
    """Rows of each valid request's batch; a file submitted twice appears twice."""
    req = requests.where((F.col("upload_type") == upload_type) & F.col("ok")).select(
        F.col("file_name").alias("source_file"), "request_id", "seq", "uploaded_by"
    )
    return batch.join(req, "source_file").withColumn("id_store", F.col("id_store").cast("bigint"))


def with_natural_keys(fact: DataFrame, dim_store: DataFrame, dim_brand: DataFrame) -> DataFrame:
    """Stored facts with id_store and brand; rows with a missing dimension row drop out."""
    stores = dim_store.select(F.col("id").alias("store_id"), "id_store")
    brands = dim_brand.select(F.col("id").alias("brand_id"), "brand")
    return fact.join(stores, "store_id").join(brands, "brand_id")


def next_ids(df: DataFrame, base: int, order_cols, id_col: str = "id") -> DataFrame:
    """New ids ``base+1 ..`` in ``order_cols`` order, for a bounded set of new rows."""
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_col, (F.lit(base) + F.row_number().over(w)).cast("bigint"))


def next_ids_by_date(df: DataFrame, base: int, date_col: str, order_cols, id_col: str = "id") -> DataFrame:
    """New unique ids for inserted facts without a single-task window.

    Rows are numbered within their date and a bucket of their key, as one
    snapshot date can hold a whole batch.  Each bucket gets an offset from a
    running total over the counts (``ID_BUCKETS`` rows per date).
    """
    part = [date_col, "_bucket"]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(ID_BUCKETS)))
    counts = dealt.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.withColumn(
        "offset", F.sum("n").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1))
    ).select(*part, F.coalesce("offset", F.lit(0)).alias("offset"))
    numbered = dealt.withColumn("rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order_cols)))
    return numbered.join(offsets, part).withColumn(
        id_col, (F.lit(base) + F.col("offset") + F.col("rn")).cast("bigint")
    ).drop("offset", "rn", "_bucket")


def merge_facts(batch_req: DataFrame, current_named: DataFrame, key, measures):
    """Winners per key and per-request insert/update counts.

    ``batch_req``: request batch rows (request_id, seq, uploaded_by, key,
    measures); ``current_named``: stored facts with natural keys and ``id``
    for at least the touched dates.  Returns ``(winners, counts)`` where
    winners hold the last request's values and the stored id (null when
    new), and counts hold rows_inserted / rows_updated per request.
    """
    key = list(key)
    w = Window.partitionBy(*key)
    ranked = batch_req.withColumn("first_seq", F.min("seq").over(w)).withColumn("last_seq", F.max("seq").over(w))
    cur = current_named.select(*key, F.col("id").alias("current_id"))
    # Both the facts and the log rows read this, so it is computed once.
    joined = ranked.join(cur, key, "left").withColumn(
        "inserted", F.col("current_id").isNull() & (F.col("seq") == F.col("first_seq"))
    ).persist()
    counts = joined.groupBy("request_id").agg(
        F.count_if("inserted").alias("rows_inserted"),
        F.count_if(~F.col("inserted")).alias("rows_updated"),
        F.max(key[0]).alias("newest_date"),
    )
    winners = joined.where(F.col("seq") == F.col("last_seq")).select(
        *key, *measures, "uploaded_by", "current_id", "request_id"
    )
    return winners, counts, joined


def merge_stores(dim_store: DataFrame, batch_req: DataFrame, base_id: int) -> DataFrame:
    """Store dimension after the queue: names from the last request naming each store.

    Within one request the group with the greatest (date, brand) names the
    store; of several such groups the greatest name counts.  Known stores keep their id; new ones get ids after ``base_id``.
    """
    per_req = batch_req.groupBy("seq", "id_store").agg(
        F.max_by("store_name", F.struct("batch_date", "brand", "store_name")).alias("store_name")
    )
    latest = per_req.groupBy(F.col("id_store").cast("bigint").alias("id_store")).agg(
        F.max_by("store_name", "seq").alias("new_name")
    )
    merged = dim_store.join(latest, "id_store", "full_outer").select(
        "id_store", "id", F.coalesce("new_name", "store_name").alias("store_name"),
        F.col("id").isNull().alias("is_new"),
    )
    old = merged.where(~F.col("is_new"))
    new = next_ids(merged.where("is_new").drop("id"), base_id, ["id_store"])
    return old.unionByName(new)


def merge_brands(dim_brand: DataFrame, batch_req: DataFrame, base_id: int) -> DataFrame:
    """Brand dimension after the queue: unknown brands added, nothing renamed or dropped."""
    seen = batch_req.select("brand").distinct()
    new = next_ids(seen.join(dim_brand, "brand", "left_anti"), base_id, ["brand"]).withColumn("is_new", F.lit(True))
    return dim_brand.withColumn("is_new", F.lit(False)).unionByName(new.select("id", "brand", "is_new"))
