"""Preparation of text corpora for language-model training.

Operators take a table of documents (``doc_id``, ``text``) and leave the
distribution of the work to Spark; Python runs inside tasks on Arrow batches.
``jobs`` holds the ready-made jobs over a folder of tables.
"""
