"""Jobs of a fraud-screening study, each a function of (spark, data folder).

The folder holds the tables as ``<name>.parquet``; jobs that write tables put
them in a fresh folder under ``spark.checkpoint.dir`` unless told otherwise.
"""
