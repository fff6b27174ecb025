"""Operators that prepare text corpora for training language models.

Text operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Nothing else
in the library depends on this package.
"""
