"""The road-crash pipeline and its reports. Every public job here takes
``(spark, data_dir)``: ``data_dir`` holds the input tables as Parquet
(``crash_reports``, ``crash_csv_lines``, ``prev_dim_*``)."""
