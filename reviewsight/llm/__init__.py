"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function on DataFrames or columns;
``queries`` applies them to the tables of a data folder.
"""
