"""The named jobs. Each public function taking ``(spark, root)`` reads the input tables stored
as ``<root>/<table>.parquet`` and returns a DataFrame."""
