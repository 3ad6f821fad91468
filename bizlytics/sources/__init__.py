"""Table schemas, readers and namespace storage."""

from bizlytics.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"
           ]
