"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own options, and
a short query function that applies it to the tables of a folder.
"""
