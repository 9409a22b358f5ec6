"""Data sources and sinks for tables."""

from leafledger.sources.database import Database, StoredOrInput
from leafledger.sources.folder import Folder, SchemaMismatch, read_tables

Source = Folder | Database | StoredOrInput

__all__ = [
    "Database",
    "Folder",
    "SchemaMismatch",
    "Source",
    "StoredOrInput",
    "read_tables",
]
