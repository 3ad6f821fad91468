"""Preparing text corpora for training language models.

Every operator takes a DataFrame of documents (an id column and a text column), works on whole
texts and returns a DataFrame. ``jobs`` holds the ``(spark, data_dir)`` entry functions.
"""
