"""Named queries and jobs over a data directory.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where the result can be expressed in SQL, a ``*_SQL`` constant next to the function holds a DuckDB
reference query, written independently of the Spark code. The tests compare the two results.
"""
