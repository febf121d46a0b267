"""Jobs bound to a folder of tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame."""
