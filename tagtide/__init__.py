"""tagtide: tag-trend analytics over question-and-answer site dumps, built on Spark.

The package turns raw post dumps and delimited hand-off files into per-year tag
statistics, yearly leaderboards, cleaned statistics and trend reports (popularity,
peak and change summaries, group shares, head-to-head shares and correlations).
Every operator is a plain function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst plans the whole job and rows stay in the executors.

Subpackages:
  functions  column expressions (attribute extraction, tag parsing, number parsing)
  sources    readers and writers for the dump and the delimited hand-off files
  operators  DataFrame operators (extraction, aggregation, cleaning, trends, shares)
  plans      end-to-end jobs over a folder of tables
  streaming  incremental versions of the dump jobs on Structured Streaming
"""

__version__ = "0.1.0"
