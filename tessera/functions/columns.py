"""Scalar column functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of the bracketed access-log time, e.g. 01/Mar/2024:05:00:00 -0500.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(text) -> Column:
    """Access-log time text to a UTC timestamp; NULL when the text is not a
    valid time (bad day, month name or offset)."""
    return F.try_to_timestamp(_col(text), F.lit(LOG_TIME_FORMAT))


def hex_prefix_uint(text) -> Column:
    """First eight hex digits of the lower-case MD5 of ``text``, read as an
    unsigned 32-bit number (bigint)."""
    return F.conv(F.substring(F.md5(_col(text)), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed, *keys) -> Column:
    """A repeatable draw in [0, 1) for a row: the MD5 prefix of
    ``'seed:key[:key...]'`` divided by 2^32.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned, so
    a split or sample is the same on any cluster and after any retry.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), _col(k).cast("string")]
    return hex_prefix_uint(F.concat(*parts)) / F.lit(4294967296.0)


def visitor_id(ip, agent) -> Column:
    """Visitor key: hex MD5 of ``len(ip) ':' ip agent``. The length prefix
    keeps ``(ip, agent)`` pairs from colliding when concatenated."""
    ip, agent = _col(ip), _col(agent)
    return F.md5(F.concat(F.length(ip).cast("string"), F.lit(":"), ip, agent))


def null_to_empty(c) -> Column:
    """NULL becomes the empty text; anything else its text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def map_distinct(df: DataFrame, column: str, function: Callable, name: str, returns: str = "string") -> DataFrame:
    """Add ``name``: a Python ``function`` of ``column``, run once for each
    distinct non-NULL value; NULL stays NULL. SQL can call the function by the
    same name afterwards."""
    df.sparkSession.udf.register(name, function, returns)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return df.join(values.select(column, F.call_function(name, F.col(column)).alias(name)), column, "left")


def ip_to_long(ip) -> Column:
    """Dotted IPv4 text to a*2^24 + b*2^16 + c*2^8 + d; NULL unless the text is
    exactly four decimal numbers 0-255."""
    ip = _col(ip)
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    for o in octets:
        ok = ok & o.isNotNull() & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)


def classify_text(text, rules: Sequence[tuple[str, Sequence[Sequence[str]]]], default: str) -> Column:
    """First matching rule wins. A rule is ``(label, alternatives)``; an
    alternative is a list of substrings that must all occur (case-sensitive).
    NULL text gives NULL."""
    text = _col(text)
    expr = None
    for label, alternatives in rules:
        cond = None
        for needed in alternatives:
            alt = None
            for s in needed:
                t = text.contains(s)
                alt = t if alt is None else (alt & t)
            cond = alt if cond is None else (cond | alt)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def date_label(ts) -> Column:
    """Label such as ``Mar-01 09:05`` for a time in UTC, whatever the session's zone."""
    seconds = F.unix_seconds(_col(ts))
    day = F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "MMM-dd")
    clock = [F.lpad(F.pmod(F.floor(seconds / unit), F.lit(size)).cast("string"), 2, "0") for unit, size in ((3600, 24), (60, 60))]
    return F.concat(day, F.lit(" "), clock[0], F.lit(":"), clock[1])
