"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a small
query function of ``(spark, folder)`` that applies it to the whole table it is
meant for. Nothing else in the library imports this package.
"""
