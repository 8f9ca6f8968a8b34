"""Headline feed ingestion: parse saved JSON responses, validate the stories and load them into the source tables."""
