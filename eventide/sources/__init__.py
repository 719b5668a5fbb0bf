"""Readers for the feed tables and parsers that turn raw feed lines into typed rows."""

from eventide.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
