"""piste: a Spark-native lakehouse for fencing competition results.

Competition documents are fetched by id from a results service, landed as
Parquet batches (bronze), normalised into checked competition, event and
result tables (silver) and summarised into reports (gold).  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.

Sub-packages:

* ``sources``   -- reading and writing the lake: tables, batches, skip list.
* ``functions`` -- column expressions: Python-literal to JSON, keys, dates.
* ``operators`` -- reusable DataFrame operators: dedupe, checks, graphs.
* ``plans``     -- the jobs: silver builds, reports, fetch-log analysis,
  ingest.
* ``streaming`` -- Structured Streaming versions of the fetch-log jobs.
"""

__version__ = "0.1.0"
