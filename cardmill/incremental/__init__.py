"""Incrementally updated tables that tolerate interrupted runs and replayed batches."""
