"""Named jobs ``job(spark, data_dir) -> DataFrame`` over the raw tables of a folder.

Each job reads only the tables it needs, with fixed schemas, builds one lazy
plan from the operators and returns the result. Jobs that must leave tables
behind (ingestion, valuation, model runs) write them under a fresh run folder
below ``spark.checkpoint.dir`` and return the written result.

Several modules also hold the same result stated as DuckDB SQL over the raw
tables (constants ending in ``_SQL``); the test suite compares the two.
"""
