"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Per-document operators are column
functions; cross-document operators take a DataFrame and ignore its other columns.
"""
