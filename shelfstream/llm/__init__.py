"""Prepare web text for language model training: filter, deduplicate, decontaminate, count and pack.

Nothing else in the library depends on this subpackage.
"""
