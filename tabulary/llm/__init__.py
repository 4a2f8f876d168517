"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function over DataFrames with its
parameters, and a ``*_job(spark, root)`` that applies it to the tables under
``root``.  Nothing else in the library imports this subpackage.
"""
