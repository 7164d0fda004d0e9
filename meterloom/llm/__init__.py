"""Operators that prepare a text corpus for training language models.

A documents table has the columns ``doc_id``, ``text`` and, for operators that require it, ``source``. Nothing else
in the library depends on this subpackage.
"""
