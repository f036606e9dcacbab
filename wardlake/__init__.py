"""Hospital operations data on Spark: ingestion, validation, bulk writes, reports and analytics."""

__version__ = "0.1.0"
