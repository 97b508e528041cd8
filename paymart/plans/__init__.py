"""Whole jobs and reports. Each public function taking ``(spark, base_dir)`` reads the
tables stored under ``base_dir`` as ``<name>.parquet`` and returns a lazy DataFrame."""
