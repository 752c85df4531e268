"""Operators for language-model training data: text, embedding and mixing jobs on Spark.

Each module holds one operator with a general interface over DataFrames.  :mod:`.queries` applies
them with production settings to the tables of one folder.
"""
