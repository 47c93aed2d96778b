"""Streaming ingest of deliveries and the views kept current from it."""
