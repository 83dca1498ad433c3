"""Operators and jobs that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with the named
columns, and the job that applies it to the tables of a data folder.
"""
