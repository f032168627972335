"""Preparing text corpora for language-model training.

Operators take DataFrames and return DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
