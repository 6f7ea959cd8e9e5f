import base64
import hashlib

from gudang.llm import warc
from gudang.session import work_folder
from tests.conftest import data_dir


def test_round_trip(spark):
    """Pages come back with their payloads; copies, made up here, are revisits of the largest id."""
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").select("page_id", "url", "html")
    odd = [(1001, "http://a b/\r\n", "same é"), (1002, None, "same é"), (1003, "u", None), (1004, "u", ""), (1002, None, "same é"), (None, "u", "no id"), (1005, "u", "x" * 3_000_000)]
    rows = pages.union(spark.createDataFrame(odd, pages.schema))
    for least in (0, 4):
        folder = work_folder(spark, "test-warc")
        warc.write_pages(rows, folder, "2024-01-01T00:00:00Z", least).write.parquet(f"{folder}/list")
        got = warc.read_archives(spark.read.parquet(f"{folder}/list"), folder).collect()
        want = []
        full = {}
        for r in rows.collect():
            full[r.html or ""] = max(full.get(r.html or "", -1), -1 if r.page_id is None else r.page_id)
        for r in rows.collect():
            payload = (r.html or "").encode()
            first = full[r.html or ""]
            revisit = first >= 0 and first != r.page_id and len(payload) >= least
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            want.append((r.page_id, "revisit" if revisit else "response", first if revisit else None, digest, len(payload), None if revisit else payload))
        found = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in got]
        assert sorted(found, key=str) == sorted(want, key=str)


def test_no_pages(spark):
    folder = work_folder(spark, "test-warc")
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_pages(empty, folder, "2024-01-01T00:00:00Z").write.parquet(f"{folder}/list")
    assert warc.read_archives(spark.read.parquet(f"{folder}/list"), folder).count() == 0
