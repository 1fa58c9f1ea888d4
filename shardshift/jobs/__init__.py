"""Ready-made jobs over a folder of Parquet tables, one function per report or action.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that write keep
their tables in a fresh database under ``spark.checkpoint.dir`` and return
what they read back.
"""
