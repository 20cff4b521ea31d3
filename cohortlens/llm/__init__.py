"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents; `jobs` applies them to
the tables of a folder.  Nothing outside this package imports it.
"""
