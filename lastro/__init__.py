"""Lastro: ETL, data quality and analytics for retail-banking data on Apache Spark."""

__version__ = "0.1.0"
