"""Read the three logs and two lookup tables from files, a log store, a database or DataFrames."""

from lagledger.sources.database import Database
from lagledger.sources.logs import InZone, Logs, Source
from lagledger.sources.schemas import LOGS, LOOKUPS, TABLES, SourceError, Table

__all__ = [
    "LOGS",
    "LOOKUPS",
    "TABLES",
    "Database",
    "InZone",
    "Logs",
    "Source",
    "SourceError",
    "Table",
]
