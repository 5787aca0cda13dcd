"""Clickmill: build, validate and query an e-commerce clickstream warehouse with Spark."""

__version__ = "0.1.0"
