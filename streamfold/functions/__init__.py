"""Column expressions: JSON payload decoding, time buckets and text helpers."""
