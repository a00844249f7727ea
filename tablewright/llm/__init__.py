"""Preparation of text corpora for training language models.

Each module holds one operator as plain DataFrame functions and, at the bottom,
a job taking ``(spark, root)``, where ``root`` is a folder holding one
``<table>.parquet`` per input table.
"""
