"""Ready-made jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the parquet tables and
returns a DataFrame; jobs that store output write to a fresh folder under the
session's ``spark.checkpoint.dir`` (or a location passed explicitly).
"""
