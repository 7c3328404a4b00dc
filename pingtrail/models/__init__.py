"""Models that are fitted to the pings with Spark and then applied to them as column expressions."""
