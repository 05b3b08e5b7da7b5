"""The jobs, each a function of ``(spark, data_dir, **parameters)`` returning a DataFrame."""
