"""Column-expression helpers built only from native Spark functions."""
