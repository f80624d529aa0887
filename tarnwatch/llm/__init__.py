"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization.

Nothing else in the library depends on this subpackage. The operators take and return DataFrames,
and :mod:`tarnwatch.llm.jobs` applies them to the tables in a data directory.
"""
