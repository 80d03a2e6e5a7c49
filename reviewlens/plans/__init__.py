"""Jobs and reports: functions of ``(spark, data_dir)`` that read the raw tables and chain operators."""
