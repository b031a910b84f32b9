"""Spark jobs that turn second-hand phone listings into attributes, prices and market reports."""

__version__ = "0.1.0"
