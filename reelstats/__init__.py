"""Movie catalog and rating-log analytics on Spark.

The package turns ``::``-delimited catalog and rating deliveries and the
typed catalog / rating stores into lazy Spark DataFrames: rankings of the
most-rated movies, genre and month reports, data-quality summaries,
approximate statistics, rating models and streaming jobs.

Layout:

* ``reelstats.functions`` - Column expressions (field cutting, number
  parsing, time-zone aware calendar parts, labels).
* ``reelstats.sources`` - readers and parsers of text deliveries, typed
  stores, and the JSON Lines / tuple-text writers.
* ``reelstats.operators`` - reusable DataFrame operators (selections,
  joins, aggregations, ranking, sketches, models, graph algorithms).
* ``reelstats.plans`` - the named queries and the report jobs.
* ``reelstats.streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
