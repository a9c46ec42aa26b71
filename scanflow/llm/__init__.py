"""Preparing text for language-model training: filters, deduplication, mixing and token files.

Each module holds one operation on DataFrames; ``jobs`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
