"""Readers and writers: input tables, CSV and JSON files, routed folders."""

from social_signals.sources.tables import ORDER, read_input, table_path

__all__ = ["ORDER", "read_input", "table_path"]
