"""Corpus preparation for language-model training: identify, clean, deduplicate, score and pack documents.

Each module holds one operator on DataFrames and, below it, a ready-made job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
