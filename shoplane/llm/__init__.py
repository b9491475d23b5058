"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` holds
the ready-made jobs ``job(spark, data_dir) -> DataFrame`` over the corpus
tables ``documents``, ``labels``, ``benchmark``, ``conversations``, ``pages``.
"""
