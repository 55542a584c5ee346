"""Ingestion of raw roads, weather, readings and measure files into typed hand-off tables."""
