"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``post_lines``, ``event_lines``,
``stat_lines``, ``tag_groups``) and returns its result lazily.
"""
