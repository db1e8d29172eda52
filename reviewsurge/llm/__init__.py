"""Operators that prepare a text corpus for training a language model.

They read a table of documents with an integer ``doc_id`` and a string ``text``. No other column is
read unless specified by a parameter. Nothing else in the library depends on this package.
"""
