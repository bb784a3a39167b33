"""changelens: change-data-capture and content-engagement analytics on Spark.

The package turns table extracts and change logs (topics stored as
``topic, partition, offset, timestamp, key, value`` rows) into typed tables,
checks their quality, joins engagement events to the content they refer to,
derives engagement metrics, keeps a deduplicated serving table and ranks
content.  Every operator is a ``DataFrame -> DataFrame`` function, so the same
code runs in batch jobs and inside Structured Streaming micro-batches.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (JSON, time, metrics, checks).
* ``sources``    -- reading the tables and topic logs, capture and backfill.
* ``operators``  -- the relational work: landing, enrichment, changelogs,
  quality, analytics, ranking, sketches and serving.
* ``streaming``  -- Structured Streaming jobs built from the operators.
* ``plans``      -- named end-to-end jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
