"""Ingest, validate and analyse data from a network of schools on Spark."""

__version__ = "0.1.0"
