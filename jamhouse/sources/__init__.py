"""Schemas, raw inputs, staging files and warehouse storage."""
