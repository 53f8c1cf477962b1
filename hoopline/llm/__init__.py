"""Operators that turn raw pages, documents and chats into training data for language models.

``jobs`` applies each operator to a data directory. Nothing else in the library depends on this subpackage.
"""
