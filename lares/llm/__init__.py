"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of tables. Nothing outside this subpackage imports it.
"""
