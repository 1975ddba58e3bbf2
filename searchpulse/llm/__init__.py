"""Preparing text corpora for language-model training.

Each module holds one operation over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``): filtering, de-duplication,
decontamination, scanning, counting and mixing. Operations take and return
DataFrames; the ``*_query`` functions apply one to a folder of tables.
"""
