"""Preparation of language-model training data: deduplication, filtering, mixing, search and tokenisation.

Every operator takes and returns DataFrames and runs as Spark jobs over the
whole input. Nothing else in the package imports this subpackage.
"""
