"""Operators for preparing language-model training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function:
language identification, near and exact duplicates, repeated passages,
benchmark decontamination, quality and URL filters, transcript formatting,
source mixing and sharding. ``jobs`` applies them to tables on disk.
"""
