"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

A document table has at least ``doc_id`` (an integer) and ``text``. No other package imports this one.
"""
