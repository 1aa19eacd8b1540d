"""Spark pipelines for yearly energy and carbon data, from raw events to models and dashboard tables."""

__version__ = "0.1.0"
