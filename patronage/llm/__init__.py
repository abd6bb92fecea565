"""Corpus preparation for language-model training: one module per operator.

Every operator takes a DataFrame with an id and a text (or vector, or page)
column and keeps to Spark plans, Arrow-batched functions or both. ``jobs``
applies them to the tables of a data folder.
"""
