"""Audit, land, load and export student information system extracts."""
