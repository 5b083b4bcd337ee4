"""The named queries, each a function of ``(spark, data_dir)`` returning a DataFrame."""
