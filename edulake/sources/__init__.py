"""Readers for warehouse tables and for the raw API responses and files that the landing jobs ingest."""
