"""Taking back uploads against a warehouse that never had them."""

import os

from pyspark.sql import functions as F

from gudang.plans import loading as Lo
from gudang.plans.withdrawal import withdraw_uploads
from gudang.sources.tables import Tables


def facts(wh):
    rows = Lo.facts_with_natural_keys(wh, "fact_sales").collect()
    return {(r.sale_date, r.id_store, r.brand): (r.day_qty, r.day_revenue) for r in rows}


def test_equals_a_load_without_the_users_files(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    # The user who sent the most files; one of them was also sent by someone else.
    sales = t.upload_requests.where("upload_type = 'sales'")
    user = sales.where("uploaded_by is not null").groupBy("uploaded_by").count().orderBy(F.desc("count"), "uploaded_by").first()[0]
    own = sales.where(F.col("uploaded_by") == user).orderBy("request_id").limit(1)
    requests = sales.unionByName(own.withColumns({"request_id": F.lit(10**6).cast("long"), "uploaded_by": F.lit(None).cast("string")}))

    def loaded(queue, name):
        wh = Lo.Warehouse.create_from(spark, sf0001, f"{tmp_path}/{name}")
        Lo.process_queue(spark, wh, queue, t.sales_extract, t.stock_extract)
        return wh

    wh = loaded(requests, "all")
    before, files = facts(wh), set(tmp_path.glob("all/fact_sales/*/*.parquet"))
    want = facts(loaded(requests.where(~F.coalesce(F.col("uploaded_by") == user, F.lit(False))), "others"))
    changes = withdraw_uploads(wh, requests, t.sales_extract, user).collect()
    assert facts(wh) == want

    by_key = {(r.sale_date, r.id_store, r.brand): r for r in changes}
    assert len(by_key) == len(changes) and {r.action for r in changes} >= {"removed", "unchanged"}
    for key, r in by_key.items():
        assert before[key] == (r.loaded_qty, r.loaded_revenue)
        after = (r.day_qty, r.day_revenue)
        assert want.get(key, (None, None)) == after
        assert r.action == ("removed" if key not in want else "unchanged" if after == before[key] else "restored")
    assert {k for k in before.keys() | want.keys() if before.get(k) != want.get(k)} <= by_key.keys()
    # Days without a change keep their files.
    days = {str(r.sale_date) for r in changes if r.action != "unchanged"}
    gone = {os.path.basename(p.parent).split("=")[1] for p in files if not p.exists()}
    assert gone <= days
