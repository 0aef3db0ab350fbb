"""reelscope: Spark-native analytics for streaming-platform title catalogues.

The library loads title metadata (JSON feed documents, ``;``-delimited
exports, stored collections) into Spark tables and answers questions about a
catalogue: content mix, social-issue topics in descriptions, representation
by country and director, genre trends by year, data quality and versions.

Layout:

* ``functions``  -- ``Column`` builders (literal splitting, year tokens, text
  normalisation) used by every other layer.
* ``sources``    -- readers and writers: stored tables, JSON feed parsing,
  delimited line parsing, resumable imports, result materialisation.
* ``operators``  -- lazy ``DataFrame -> DataFrame`` building blocks: filters,
  aggregates, distributions, rankings, version handling, topics, graphs,
  text mining and sketches.
* ``plans``      -- the catalogue jobs, each a function of
  ``(spark, data_dir)`` that reads the stored tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
