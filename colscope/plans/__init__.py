"""End-to-end jobs over a folder of named parquet tables.

Every job takes ``(spark, root)``: ``root`` holds ``<table>.parquet`` files
such as ``column_extracts``, ``dataset_lines`` or ``service_requests``.
"""
