"""Daymark: ingest, validate, profile and forecast business-dated metrics on Spark."""

__version__ = "0.1.0"
