"""Table sources and sinks: raw extracts, stored databases and plain DataFrames."""

from wardlake.sources.database import Database, Source, open_tables
from wardlake.sources.extract import Extract, read_requests
from wardlake.sources.ranged import RangedTable
from wardlake.sources.store import Change, TableStore
from wardlake.sources.tables import FrameTables, Tables

__all__ = [
    "Change",
    "Database",
    "Extract",
    "FrameTables",
    "RangedTable",
    "Source",
    "TableStore",
    "Tables",
    "open_tables",
    "read_requests",
]
