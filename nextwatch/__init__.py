"""nextwatch: a Spark-native "what to watch next" recommender and its data jobs.

The package is organised by role:

* ``sources``   - reading the input tables (with schema checks) and raw log files.
* ``functions`` - reusable column expressions and plan helpers (ranking, pair
  generation, size-checked broadcast, strict timestamp parsing).
* ``operators`` - DataFrame -> DataFrame building blocks: interactions,
  neighbors, scoring, evaluation, matrix factorization, data quality, commit
  test gate and log parsing.
* ``plans``     - end-to-end jobs over a folder of tables: they wire operators
  together, write their outputs and return the resulting DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and merge jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
