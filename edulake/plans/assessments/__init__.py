"""Assessment archives: CSV landing, results loading and reports."""
