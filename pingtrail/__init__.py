"""Mobility analytics over device location pings, on Apache Spark."""
