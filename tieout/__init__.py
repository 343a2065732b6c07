"""Reconcile a general ledger against its downstream posting system using Apache Spark."""

__version__ = "0.1.0"
