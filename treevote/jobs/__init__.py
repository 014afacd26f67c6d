"""Named jobs. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``. Jobs that
write tables of their own put them in a fresh folder under the session's
``spark.checkpoint.dir``.
"""
