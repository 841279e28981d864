"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, redact, encode and pack.

Operators take DataFrames with a ``text`` column, plus an integer ``doc_id`` when documents are compared. Unless
documented otherwise, null text is treated as empty, other columns pass through unchanged, and output columns overwrite
input columns of the same name. Empty input produces an empty result with the usual schema. Each task holds a bounded
amount of text in memory, or a single document if that document exceeds the bound.
"""
