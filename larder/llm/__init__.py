"""Text corpus preparation for language model training: filtering, deduplication, scoring, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Every row is a document, so a
repeated row is a duplicate, and a null ID is treated like any other. Operators read only the columns they
reference, so other columns may have any name. Nothing outside this package depends on it.
"""
