"""Tennis match analytics on Apache Spark: clean tables, named metrics, summaries and search."""

__version__ = "0.1.0"
