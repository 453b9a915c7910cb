"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Mixing and sharding also require a ``source``.
Null text is always treated as empty. See each operator's docstring for other edge cases.
Nothing else in the library depends on this package.
"""
