"""Preparing a text corpus for language-model training: filter, deduplicate, redact and pack.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read no
other columns unless documented, so extra columns may have any name. Nothing else in the library
imports this subpackage.
"""
