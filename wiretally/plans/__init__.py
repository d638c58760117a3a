"""Predefined queries with the signature `query(spark, data_dir) -> DataFrame`.

Each runs a job or analysis on the landed tables of `wiretally.sources.dataset`. All writes go to a
new scratch directory, so running a query never modifies existing data. Queries with exact results
have a reference implementation in DuckDB SQL under `sql/`, and the tests compare the two.
"""
