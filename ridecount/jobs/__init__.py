"""Runnable jobs: each reads the stop-visit tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters. The
reference SQL constants beside some jobs state the same result in DuckDB SQL
over the same tables, registered as views under their table names; the test
suite compares the two.
"""
