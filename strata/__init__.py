"""Layered ELT on Spark: ingest operational tables into a raw bronze layer and build history tables in silver."""
