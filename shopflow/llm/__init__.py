"""Preparing text for language-model training: filters, de-duplication, scoring and formatting.

Each module holds one operator over plain DataFrames or columns; `jobs` applies them to the
tables of a data folder.
"""
