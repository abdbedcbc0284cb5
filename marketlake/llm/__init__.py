"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames and the job that applies it to the
stored tables of a folder.  Nothing else in the library imports this package.
"""
