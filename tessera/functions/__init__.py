"""Column expressions shared by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tessera.functions.columns import (
    classify_text,
    date_label,
    hex_prefix_uint,
    ip_to_long,
    keyed_uniform,
    map_distinct,
    null_to_empty,
    parse_log_time,
    visitor_id,
)

__all__ = [
    "classify_text",
    "date_label",
    "hex_prefix_uint",
    "ip_to_long",
    "keyed_uniform",
    "map_distinct",
    "null_to_empty",
    "parse_log_time",
    "visitor_id",
]
