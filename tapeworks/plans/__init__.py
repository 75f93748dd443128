"""Batch jobs that run several reads and writes in a fixed order."""
