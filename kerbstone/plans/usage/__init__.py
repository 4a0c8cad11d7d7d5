"""Operational reports on platform usage, data quality and timeliness."""
