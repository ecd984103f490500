"""Models trained on attendance data: risk, patterns, forecasting and regression."""
