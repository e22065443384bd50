"""The ticket analyses: one function per question, each ``(spark, data_dir, ...) -> DataFrame``."""
