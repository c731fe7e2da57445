"""Operators for preparing language-model training data.

Each module holds one operator that works on DataFrames, and the job that applies it
to a table folder. ``words`` and ``documents`` hold what several operators share.
"""
