"""Named queries and report jobs.

Every query function takes ``(spark, base, ...)``: ``base`` is a folder of
Parquet tables (``movies``, ``ratings``, ``movie_lines``, ``rating_lines``)
and the remaining keyword arguments are the query's parameters with their
defaults. They return lazy DataFrames; nothing is collected to the driver.
"""
