"""Reusable column expressions: the text line grammar, UTC dates, id hashing."""

from basketpairs.functions.hashing import bucket_hash, unit_hash

__all__ = [
    "bucket_hash",
    "unit_hash",
]
