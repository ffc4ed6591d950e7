"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with the columns
it names, followed by the job that applies it to a folder of tables.
"""
