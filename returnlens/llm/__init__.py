"""Preparation of text, conversations and vectors for language-model training.

Each module holds one operator, a function of DataFrames, and a query that
applies it to the landed tables.
"""
