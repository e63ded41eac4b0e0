"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables of a folder.
"""
