"""gudang: retail sales and stock analytics on Spark.

The library reads daily sales extracts and stock snapshot extracts, cleans
them, merges them into a star-schema warehouse that is safe to reload, and
computes the brand scorecard, the store-by-brand revenue matrix and the
dashboard datasets derived from them.  Everything is expressed as Spark
DataFrame jobs so that the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  column expressions (parsing, text rules, ratios, formats)
* ``sources``    readers for extract folders, workbooks and warehouse tables
* ``operators``  DataFrame -> DataFrame steps (cleaning, batches, merges)
* ``plans``      end-to-end jobs: loads, reports, dashboard, analytics
* ``streaming``  Structured Streaming ingest of arriving extract files
"""

__version__ = "0.1.0"
