"""Reports and pipelines: functions of ``(spark, base_dir)`` returning DataFrames."""
