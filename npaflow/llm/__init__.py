"""Operators for preparing language-model training data from tables of documents.

Each module holds one operator over a DataFrame of documents (or web pages) and
the job that applies it to the tables of a data folder. Nothing else in the
library depends on this subpackage.
"""
