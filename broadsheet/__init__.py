"""Broadsheet: an analytics warehouse for an online publisher, built on PySpark."""

__version__ = "0.1.0"
