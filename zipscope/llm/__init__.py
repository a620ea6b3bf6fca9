"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; nothing
else in the library imports this subpackage. ``queries`` applies each operator to a
folder of tables with production settings.
"""
