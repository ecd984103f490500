"""Sinks that publish results without exposing partially written tables to readers."""
