"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` has one function per
registered job, ``(spark, data_dir) -> DataFrame``.
"""
