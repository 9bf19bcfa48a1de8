"""Connectors: topic readers and writers, tables, JDBC and console sinks."""
