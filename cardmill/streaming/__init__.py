"""Structured Streaming jobs that consume pages, cards and attributes from landing folders."""
