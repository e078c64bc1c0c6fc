"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents, web pages or
conversations, with a function that applies it to a stored table.  Nothing
outside this subpackage imports it.
"""
