"""Named queries over a dataset. Each takes a SparkSession and the dataset directory.

A plan runs a job or operator with a fixed configuration and returns its result. Plans that write
output use a new subdirectory of the session's shared directory. The ``_sql`` modules provide
independent DuckDB reference queries that the tests compare against.
"""
