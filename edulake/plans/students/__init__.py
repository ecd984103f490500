"""Student reports: households, duplicate records, grades, transfers and early warning indicators."""
