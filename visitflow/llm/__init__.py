"""Operators that turn raw documents into training data for language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies every operator to a folder of tables.
"""
