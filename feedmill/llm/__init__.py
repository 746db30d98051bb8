"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as an empty string throughout.
"""
