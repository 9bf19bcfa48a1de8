"""The named analytic queries.

Each query is a function ``(spark, data_dir) -> DataFrame`` over the
landed tables in ``data_dir`` (``<name>.parquet``), built only from lazy
DataFrame operations so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregates.
"""
