"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data also take ``output``, the root path of their store. If it is omitted, they write to a new
store in shared scratch space. ``sql/`` contains equivalent DuckDB queries, which the tests use as a reference.
"""
