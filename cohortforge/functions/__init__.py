"""Column functions: scalar expressions built from pyspark.sql.functions only."""
