"""End-to-end jobs taking ``(spark, tables_dir)``; ``sql/`` holds DuckDB reference SQL for those whose result SQL can state."""
