"""End-to-end jobs and reports. Each public function takes ``(spark, data_dir)``,
reads the tables under ``data_dir`` and returns a DataFrame."""
