"""Predefined queries over a directory of Parquet tables, each a function ``(spark, data_dir) -> DataFrame``.

Queries accept the deployment's ``settings``. Those that write also accept an ``output`` location, which defaults to a
new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, a ``..._SQL`` constant next
to the function provides a DuckDB reference implementation, not tuned for scale. The tests check each query against it.
"""
