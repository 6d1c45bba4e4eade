"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a query ``(spark, sf_dir)`` that applies it to a folder of Parquet tables.
"""
