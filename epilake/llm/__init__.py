"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; the work is dealt out
by Spark.  Texts are read whole, and no rows are dropped or sampled to make a
job lighter.  `queries` applies each operator to the tables of one folder.
"""
