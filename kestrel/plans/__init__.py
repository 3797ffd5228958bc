"""Jobs over a folder of named tables; each takes ``(spark, tables_dir)``."""
