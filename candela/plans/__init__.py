"""Runnable jobs over a folder of tables, the table store, and run-time helpers."""
