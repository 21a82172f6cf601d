"""Dashboard panels and alerts for deliveries, logs, data quality results and the table registry."""
