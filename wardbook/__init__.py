"""Hospital discharge abstracts, data quality checks and statistics on Apache Spark."""

__version__ = "0.1.0"
