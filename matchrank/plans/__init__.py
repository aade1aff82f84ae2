"""End-to-end Spark jobs.

Each job takes a SparkSession and ``tables_dir``, the input table directory, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in DuckDB SQL and serve as
independent reference implementations for the tests.
"""
