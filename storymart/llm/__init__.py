"""Text corpus preparation for language model training: extraction, scoring, deduplication, mixing and tokenization.

DataFrame operators expect a bigint `doc_id` and a string `text` column; `jobs` provides a ready-made job for each.
Nothing else in the library depends on this package.
"""
