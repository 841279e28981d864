"""Schemas, readers and writers for page files, sheets and incremental tables."""
