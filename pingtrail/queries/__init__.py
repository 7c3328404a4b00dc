"""Predefined reports over a dataset folder (see ``sources.dataset``), each a function of ``(spark, data_dir)``.

A report that wraps a job runs it in scratch space and returns its stored output. If a report can be expressed in
plain SQL, an equivalent DuckDB query is defined next to the function, and the tests compare their results.
"""
