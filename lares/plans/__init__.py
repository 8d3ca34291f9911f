"""Analyses over a folder of delivered tables; each query is ``(spark, data_dir) -> DataFrame``."""
