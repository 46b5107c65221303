"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or vectors) and the
function that runs it on a folder of tables. Nothing outside this package imports it.
"""
