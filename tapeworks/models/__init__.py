"""Models fitted on Spark aggregates of historical trades and health metrics."""
