"""Daily reports and analytics over query audit, API and slow-statement logs, on Apache Spark."""

__version__ = "0.1.0"
