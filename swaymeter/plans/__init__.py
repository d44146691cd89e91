"""Named queries over a directory of study tables. Each takes ``(spark, data_dir)``."""
