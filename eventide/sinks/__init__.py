"""Delivery of results: files, relational tables, broker topics and external services."""
