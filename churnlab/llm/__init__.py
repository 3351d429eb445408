"""Operators for preparing text and vectors for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and the query that
applies it to a folder of tables.  Operators select the columns they are told to read, so other
columns of the input, whatever their names, neither clash with nor reach the result.
"""
