"""Customs-trade warehouse on Spark.

Monthly customs-declaration feeds are cleaned into a Silver staging table,
modelled as a star schema (one sub-item grain fact table and twelve
dimensions), exported to Gold Parquet, audited, and reported on without
double-counting the item amounts that repeat on every sub-item line.

Sub-packages:

* ``functions``  Column expressions (parsing, text cleaning, dates, labels).
* ``operators``  Generic DataFrame operators (surrogate keys, first-row flags,
  survivors, top-k, shares, long-tail folding, lookups, audits).
* ``sources``    Feed, lookup and warehouse table readers and writers.
* ``plans``      The customs model: Silver, dimensions, fact, reports, audits,
  raw-feed verification and the full warehouse load.
* ``streaming``  Structured Streaming ingestion and incremental totals.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
