"""Streaming jobs: bounded (drain and exit) and continuous runs.

Every job writes through ``foreachBatch`` sinks that are idempotent per
micro-batch: a batch's output goes to its own ``batch_id=N`` folder,
overwritten on replay. With the query checkpoint this gives exactly-once
results when a run stops between a write and its commit.
"""
