"""Preparation of language-model training data from the shared text tables.

Every module holds one operator on Spark DataFrames; ``queries`` has the jobs
that apply them to a table folder. Nothing else in the library imports this
subpackage.
"""
