"""Readers of the shop's stored tables and topics, and the sinks jobs write to."""

from marquee.sources.tables import read_table, read_event_table, table_path, EVENT_TABLE_NAMES
from marquee.sources.text import read_lines
from marquee.sources.sinks import write_snapshot, merge_into, BatchWriter

__all__ = [
    "read_table", "read_event_table", "table_path", "EVENT_TABLE_NAMES",
    "read_lines", "write_snapshot", "merge_into", "BatchWriter",
]
