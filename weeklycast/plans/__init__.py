"""Named jobs. Each takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame; jobs that must store
their result write it under the session's shared checkpoint folder first.
"""
