"""Analyses composed from the operators: climate, data quality, ingest and forecasts."""
