"""Reports on the insurance dataset, each implemented as a ``job(spark, data_dir)`` function.

``data_dir`` contains one ``<table>.parquet`` per table. Jobs that write output use a new directory
under ``spark.checkpoint.dir``. Most jobs have a corresponding ``*_SQL`` constant, a DuckDB
reference query that produces the same result and is used only in tests.
"""
