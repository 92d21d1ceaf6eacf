"""Named jobs over the raw feeds.

Each job is a function of ``(spark, feed_dir)``: it reads the feeds it needs
from ``feed_dir`` (one Parquet file per feed, named after the feed), composes
operators from :mod:`epilake.operators`, and returns the result as a lazy
DataFrame.  Jobs that maintain tables write them under a fresh folder in the
session's checkpoint location and return a report or the table read back.
"""
