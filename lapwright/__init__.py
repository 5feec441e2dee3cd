"""Motor racing lap-timing analytics on Spark, from timing feed ingestion to lap-time models."""

__version__ = "0.1.0"
