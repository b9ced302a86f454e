"""Structured Streaming ingestion of the price and weather feeds, and the derived tables it maintains."""
