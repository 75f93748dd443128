"""Readers and writers: input tables, the record stream, the raw archive and stored tables."""
