"""Operators that turn raw pages, documents and conversations into training data for language models.

Nothing else in the library imports this package.
"""
