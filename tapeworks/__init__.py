"""Market-trade analytics on Spark: ingest, live prices, warehouse loads and monitoring."""

__version__ = "0.1.0"
