"""Operators that prepare a text corpus for training language models.

Unless a module states otherwise, each document is a row with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, other columns are ignored, and an empty input produces an empty result.
"""
