"""Tillstar: Apache Spark pipelines that build a validated star schema from e-commerce clickstream data."""

__version__ = "0.1.0"
