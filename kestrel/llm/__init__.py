"""Operators that prepare text corpora for training language models.

Quality rules, exact and near-duplicate removal, repeated-passage removal,
source mixing, main-text extraction, web archives, token files and packing.
Each module holds one operator as DataFrame transformations; ``queries`` runs
them over a folder of tables.
"""
