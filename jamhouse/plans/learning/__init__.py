"""Spark ML models trained on the fact table."""
