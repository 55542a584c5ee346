"""A road-congestion data warehouse on Apache Spark."""

__version__ = "0.1.0"
