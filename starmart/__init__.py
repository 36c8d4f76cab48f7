"""Dimensional ETL and analytics for a chain of retail stores, on PySpark."""
