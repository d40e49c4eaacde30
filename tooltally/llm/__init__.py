"""Corpus preparation for language-model training: sharding, leak removal,
token counts, quality rules, near-copy and repeated-text removal, web archives,
chat formatting, page rendering and packing.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables.
"""
