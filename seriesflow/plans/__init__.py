"""Predefined queries over a directory of feeds: each is `function(spark, data_dir) -> DataFrame`.

Queries that write tables or models use a new directory under `spark.checkpoint.dir`. Where a
result can be expressed in plain SQL, a `<FUNCTION>_SQL` constant follows the function. It is an
independent DuckDB implementation over views of the feeds, which the tests use as a reference.
"""
