"""Sentiment analytics for forum posts and comments on Spark.

Posts and comments arrive as XML rows, from dump files or a message stream.
They are parsed, cleaned, tokenized, scored against positive and negative
word lists, labelled, enriched with their authors' names and locations, and
stored as partitioned Parquet for reporting.
"""
