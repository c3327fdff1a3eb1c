"""Sync mutable tables into version logs and build a property graph from them with Spark."""

__version__ = "0.1.0"
