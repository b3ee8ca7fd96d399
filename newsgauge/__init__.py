"""Load coded news events into a star schema and report regional stability using Spark."""

__version__ = "0.1.0"
