"""Named jobs: each takes ``(spark, input_dir)`` and returns a DataFrame."""
