"""Reconcile conference papers, publishing rights and registrations on Apache Spark."""

__version__ = "0.1.0"
