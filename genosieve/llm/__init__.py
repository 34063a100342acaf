"""Text corpus preparation for language model training: cleaning, deduplication, mixing, packing and storage.

Each operator takes DataFrames and returns a DataFrame. `genosieve.llm.plans` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""
