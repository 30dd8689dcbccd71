"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Operators select their input columns by name and
ignore the rest, so extra input columns never collide with internal ones.
"""
