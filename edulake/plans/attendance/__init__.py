"""Attendance: the student-day fact table, the dashboard built on it, and absence reports."""
