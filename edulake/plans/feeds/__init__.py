"""Ingestion, monitoring and discipline reports for the behaviour service's feeds."""
