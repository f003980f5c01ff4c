"""Operators for preparing language-model training data at scale.

Every operator is a function from DataFrames to a DataFrame (or to a column
function); ``jobs`` binds them to a table root. Nothing outside this
subpackage depends on it.
"""
