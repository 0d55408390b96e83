"""Structured Streaming jobs over the live trip feed: deduplication,
ingestion into the trips table, late-record routing and feed statistics."""
