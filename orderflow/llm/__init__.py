"""Preparing text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) and a function ``<name>_table(spark, tables_dir)`` that
runs it over the ``documents`` table of a folder.
"""
