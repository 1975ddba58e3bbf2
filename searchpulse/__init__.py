"""Search-interest analytics on Spark.

Turns a raw search log, or per-term results landed from an interest service,
into daily and regional interest scores, aligns terms into comparison tables,
and keeps wide history tables current with keyed delete-then-insert loads,
backfills and streaming refreshes.

Sub-packages:

* ``functions`` - column expressions (text normalisation, dates, scores).
* ``sources``   - table readers with explicit schemas, CSV hand-off, catalog
  tables with staging, JDBC staging loads.
* ``operators`` - DataFrame-to-DataFrame building blocks (counting, scoring,
  reshaping, upserts, audits, sketches).
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the refresh jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
