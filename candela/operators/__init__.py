"""DataFrame operators: feed cleaning, indicators, reads, daily views, alerts, merges and reports.

Each ``*_sql.py`` module beside them states the same queries in DuckDB SQL for the tests.
"""
