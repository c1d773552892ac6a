"""Preparation of text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the tables of a data folder. Nothing else in the package imports this part.
"""
