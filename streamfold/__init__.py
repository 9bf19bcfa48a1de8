"""streamfold: JSON message streams turned into tables, on Spark.

The package reads topics landed in the broker's message envelope, decodes
and validates their JSON payloads, computes keyed and windowed averages,
keeps a keyed (last-write-wins) users table and an append-only results
table, and runs the same logic as bounded or continuous Structured
Streaming jobs with checkpointed, replay-safe sinks.

Layout:
  functions/  column expressions (JSON decode, time buckets, text helpers)
  operators/  DataFrame -> DataFrame building blocks (dedup, averages, ...)
  sources/    topic readers and writers, tables, JDBC and console sinks
  plans/      the named analytic queries, each a function of (spark, data_dir)
  streaming/  long-running and bounded streaming jobs
"""

__version__ = "0.1.0"
