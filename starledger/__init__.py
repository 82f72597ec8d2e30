"""starledger: sales and profitability analytics on Spark.

The library turns a flat table of sales line items into a cleaned table, a star
schema (customer, product, location and calendar dimensions around a line-item
fact) and a set of KPI reports, using Spark DataFrame expressions end to end.

Sub-packages:

* ``functions`` - column expressions: cleaning rules, calendar attributes, measures.
* ``sources``   - source schemas, schema checks, typed ingestion of text exports, storage.
* ``operators`` - reusable distributed building blocks: dense keys, size-checked
  lookups with skew handling, exact and approximate percentiles, gap filling,
  outlier rules, change-feed merges.
* ``plans``     - the jobs: cleaning, star schema, KPI reports, data-quality reports,
  whole-pipeline runs.
* ``streaming`` - Structured Streaming versions of the cleaning, totals and merges.
"""

__version__ = "0.1.0"
