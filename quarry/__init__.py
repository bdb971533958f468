"""quarry: batch analytics and machine-learning jobs on Spark DataFrames.

The package turns raw tables (ratings, plays, headlines, reviews, passengers,
bike hours, taxi fixes, baskets, flowers, houses, body measurements) into
clean tables, features, fitted models and evaluation reports.  Every job is a
plan of DataFrame operations and ``pyspark.ml`` stages, so Catalyst and the
ML library do the distributed work.

Layout:

* ``sources``   -- table loading with declared schemas, text readers, sinks.
* ``functions`` -- column expressions (splits, normalisation, parsing).
* ``operators`` -- reusable DataFrame -> DataFrame operators.
* ``plans``     -- the named jobs, one function per job taking (spark, data_dir).
* ``streaming`` -- Structured Streaming jobs and their versioned table sink.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
