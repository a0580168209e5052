"""Readers for landed provider data and stored tables."""

from candela.sources.tables import read_feed_stream, read_table, table_path

__all__ = ["read_feed_stream", "read_table", "table_path"]
