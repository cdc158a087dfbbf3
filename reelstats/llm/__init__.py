"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the library imports this package.
"""
