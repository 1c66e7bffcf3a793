"""Predefined jobs. Each takes a session and a data directory (see ``sources.tables``) and returns a DataFrame.

Jobs that write data also take ``output``, which defaults to scratch space that lasts for the lifetime of the
application. Each module has a companion ``NAME_sql`` module with equivalent DuckDB reference queries for the tests.
"""
