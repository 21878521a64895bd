"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface and, below it,
the job that applies it to a folder of tables (``documents``, ``pages``,
``benchmark``, ``labels``, ``conversations``).  Nothing outside this
subpackage imports it.
"""
