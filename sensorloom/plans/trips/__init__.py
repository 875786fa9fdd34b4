"""Bike trip pipelines: file normalization, enrichment and hourly aggregation."""
