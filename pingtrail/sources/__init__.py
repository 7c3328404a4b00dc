"""Readers and writers for pings, lookup tables and results on any Spark-supported file system."""
