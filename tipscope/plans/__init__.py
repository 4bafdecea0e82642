"""Predefined queries over a data folder (see ``sources.dataset``), each callable as ``query(spark, folder)``.

Queries that write data accept an optional ``output`` path, which defaults to a new folder in the shared
scratch directory. Each module has a ``<module>_sql`` counterpart with reference implementations in DuckDB
SQL, written for readability rather than scale. The tests compare the results of the two.
"""
