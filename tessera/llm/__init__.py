"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface (any DataFrame, any
column names) and a thin query of ``(spark, base)`` that applies it to the
``documents`` or ``pages`` table under ``base``.  ``arrays`` holds what the
array-based operators share.
"""
