"""Spark ML models trained on hand-labelled titles and cards, and on offer data."""
