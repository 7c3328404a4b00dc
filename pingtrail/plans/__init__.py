"""End-to-end batch jobs that read from and write to storage.

Each job takes a Spark session, paths and a date selection, processes all dates in one Spark plan, overwrites only
the dates that it computed, and returns the written data or a run report.
"""
