"""Versioned tables on plain Parquet, and pure DataFrame corrections."""

from tessera.tables.changelog import ChangeLogTable
from tessera.tables.versioned import SchemaMismatch, VersionedTable

__all__ = [
    "ChangeLogTable",
    "SchemaMismatch",
    "VersionedTable",
]
