"""Column-agnostic ``DataFrame -> DataFrame`` operators built from Spark's own functions."""
