"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own general interface, and a function
of ``(spark, folder)`` that applies it to a whole table of that folder.
Nothing else in the library depends on this subpackage.
"""
