"""Ready-to-run jobs over the sensor tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables in ``data_dir`` and returns its result lazily.  Jobs with a
SQL statement of the same result carry it as a module constant; the
statements are DuckDB SQL over the same tables and serve as independent
checks of the Spark plans.
"""
