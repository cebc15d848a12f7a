"""Behavioural analytics for large e-commerce event logs, built on PySpark."""

__version__ = "0.1.0"
