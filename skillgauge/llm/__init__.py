"""Operators for preparing language-model training data.

Each module holds one operator. All of them take DataFrames and column names, read only the
columns they name (extra columns of the input never clash with their own), and return their
results keyed by the caller's id column. ``queries`` applies them to the table folders.
"""
