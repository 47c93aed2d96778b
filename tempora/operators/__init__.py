"""Reusable DataFrame operators: filters, aggregates, extremes, joins, ordering."""
