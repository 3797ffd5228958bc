"""Training-data operators: deduplication, decontamination, quality, mixing, scoring and counting.

Each module holds one operator.  Operators take DataFrames and return
DataFrames; the jobs of :mod:`kestrel.llm.jobs` apply them to a folder of
tables.  Nothing outside this package depends on it.
"""
