"""Corpus preprocessing for language model training: filtering, deduplication and packing.

Operators that add columns preserve all input rows and all other columns. An input column with the
same name as an added column is overwritten. Null text is treated as an empty string throughout.
"""
