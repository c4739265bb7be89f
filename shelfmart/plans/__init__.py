"""Whole jobs: each reads the input tables from a folder, runs operators on
Spark, writes durable results to the shared work folder and returns a
DataFrame.  Every public job takes ``(spark, data_dir)``."""
