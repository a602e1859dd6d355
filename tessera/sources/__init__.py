"""Readers and writers."""

from tessera.sources.access_log import (
    ACCESS_LOG_COLUMNS,
    parse_access_log,
    read_parsed_log,
    read_quarantine,
    write_parsed_log,
)
from tessera.sources.files import (
    read_csv,
    read_delimited,
    read_edges,
    read_json,
    read_libsvm,
    read_lines,
    read_table,
    write_bucketed,
    write_libsvm,
    write_parquet,
)

__all__ = [
    "ACCESS_LOG_COLUMNS",
    "parse_access_log",
    "read_csv",
    "read_delimited",
    "read_edges",
    "read_json",
    "read_libsvm",
    "read_lines",
    "read_parsed_log",
    "read_quarantine",
    "read_table",
    "write_bucketed",
    "write_libsvm",
    "write_parquet",
    "write_parsed_log",
]
