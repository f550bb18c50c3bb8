"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a thin ``(spark, folder)`` job that applies it to the
``documents`` or ``pages`` table with production parameters.
"""
