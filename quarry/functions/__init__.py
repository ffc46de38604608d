"""Column-level helpers built from ``pyspark.sql.functions``; all stay inside code generation."""
