"""Preparing text for language-model training: cleaning, deduplication,
decontamination, tokenising, counting and formatting, as Spark jobs.

Each module holds one operator, a function over DataFrames with its own
parameters, and the named query that applies it to a whole table.
"""
