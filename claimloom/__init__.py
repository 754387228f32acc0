"""Claim risk analytics on Spark, from raw message ingestion to decision monitoring."""

__version__ = "0.1.0"
