"""Training data preparation for language models: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Each operator reads only the columns it specifies, so extra
input columns have no effect, regardless of their names.
"""
