"""Built-in jobs. Most take ``(spark, data_dir)``, where ``data_dir`` contains the shop's Parquet tables.

Jobs that write output take the destination as an additional argument, defaulting to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent DuckDB reference queries for the tests.
"""
