"""Operators that turn raw pages and documents into training data for language models.

Every operator takes DataFrames and reads only the columns listed in its docstring, so additional
columns may have any name. A word is a run of characters other than ASCII whitespace (space and
``\\t`` through ``\\r``).
"""
