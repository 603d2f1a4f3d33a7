"""Operators that prepare training text: filtering, deduplication, redaction,
archives, mixing, token counts, packing and sharding of document tables.

Nothing else in the library imports this subpackage.
"""
