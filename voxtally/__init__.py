"""voxtally: sentiment analytics over short, timestamped posts, built on Spark.

The package cleans raw post exports, moves posts through message streams,
scores each post's sentiment with a lexicon and valence rules, attributes it
to the tracked candidate it mentions most, and reports mean sentiment per
candidate overall, by day, by week and over the latest posts.  Every
operator is a function from DataFrames (or Columns) to DataFrames (or
Columns), so the same code serves batch jobs and Structured Streaming.

Layout:

- ``functions``: column expressions (text cleaning, time parsing, entity
  detection, sentiment scoring, message encoding).
- ``operators``: DataFrame-to-DataFrame operators (preparation, enrichment,
  reports, word counts, scorer comparisons, validation, sketches, learning).
- ``sources``: readers and writers (Parquet tables, CSV, text, topics, JDBC).
- ``plans``: runnable jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming jobs over the same operators.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
