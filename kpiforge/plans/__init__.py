"""Jobs taking ``(spark, data_dir)``: each reads the raw tables and returns a DataFrame."""
