"""Structured Streaming jobs that read ping files from a landing directory.

Pings may arrive in any order, for any date and across any number of micro-batches: the result always matches a single
batch over all of them. Dates are never finalized, so neither late nor far-future pings cause rows to be dropped.
For this reason, jobs store their state in date-partitioned logs rather than in state that a watermark evicts.

Each micro-batch appends its changes without rewriting existing data. Each job keeps its checkpoint in its output
directory and resumes after a restart without losing or duplicating pings.
"""
