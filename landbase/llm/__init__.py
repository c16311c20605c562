"""Prepare text corpora for language model training: extract, filter, deduplicate, mix, pack and search.

Nothing else in the library depends on this package.
"""
