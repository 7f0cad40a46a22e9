"""Operators that prepare text for training language models.

Each module holds one operator as a function of DataFrames. ``queries`` applies
them to the document and page tables of a folder.
"""
