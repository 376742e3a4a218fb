"""Structured Streaming versions of ingestion, latest values, the EU trend mart and daily counts."""
