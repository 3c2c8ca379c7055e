"""Query functions for every package output, with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables defined in :mod:`assaymill.sources.tables`. Queries that run
a job write to a scratch folder that exists for the lifetime of the Spark application; call the job
directly to persist its output. Queries that load a warehouse use a dedicated database,
``assaymill_scratch_<id>``.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL.
These are not designed to scale; the tests compare their results with Spark's.
"""
