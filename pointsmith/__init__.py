"""Customer analytics for a loyalty programme's points log, on Apache Spark."""

__version__ = "0.1.0"
