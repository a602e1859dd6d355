"""Access-log parsing with a quarantine for lines that fit no layout.

Two layouts are accepted:

* main:   ``LB - - [time]  "METHOD path PROTO" status size "referrer" "agent" duration "ip1, ip2, ..."``
  (one or two spaces after the closing bracket)
* common: ``client - - [time] "METHOD path PROTO" status size``

Each line is matched by one regular expression per layout; the groups are
packed into a single delimited string by one ``regexp_replace`` and split
once, instead of running one ``regexp_extract`` per field. Everything stays a
JVM expression, so the scan, parse and filter run in one code-generated
stage with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import parse_log_time
from tessera.operators.joins import spread

_REQUEST = r'"([^ "]*) ([^ "]*) ([^ "]*)"'
_HEAD = r"^(\S+) (\S+) (\S+) \[([^\]]*)\]"
MAIN_LAYOUT = _HEAD + r' {1,2}' + _REQUEST + r' ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" (\S+) "([^"]*)"\z'
COMMON_LAYOUT = _HEAD + r" " + _REQUEST + r" ([0-9]{3}) ([0-9]+|-)\z"
MAIN_GROUPS = 13
COMMON_GROUPS = 9

# Field separator for the packed groups; a line whose fields contain it falls
# back to per-field extraction, so no line is parsed wrongly.
_SEP = "\u0001"

ACCESS_LOG_COLUMNS = [
    "log_file", "ipaddress", "clientidentd", "userid", "event_time", "method", "endpoint",
    "protocol", "response_code", "content_size", "referrer", "agent", "duration",
    "ip1", "ip2", "ip3", "ip4",
]


def _with_groups(df: DataFrame, line: Column, pattern: str, n: int, name: str) -> DataFrame:
    """Add column ``name``: the array of the n capture groups of ``pattern``
    in ``line``, NULL when the line does not match.

    Each step is its own projection that the next one reads by name, so
    the optimizer keeps the regular expressions from being copied into
    every field that uses them."""
    ok, packed = f"{name}_ok", f"{name}_packed"
    df = df.withColumn(ok, line.rlike(pattern))
    df = df.withColumn(
        packed,
        F.when(F.col(ok), F.split(F.regexp_replace(line, pattern, _SEP.join(f"${i}" for i in range(1, n + 1))), _SEP)),
    )
    exact = F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, n + 1)])
    return df.withColumn(
        name, F.when(F.size(F.col(packed)) == n, F.col(packed)).otherwise(F.when(F.col(ok), exact))
    ).drop(ok, packed)


def parse_access_log(lines: DataFrame, line_col: str = "line", file_col: str = "log_file") -> DataFrame:
    """Parse every line; ``parsed`` is false for lines to quarantine.

    The result keeps ``log_file`` and ``line`` beside the typed fields, so one
    pass feeds both the parsed table and the quarantine.
    """
    line = F.col(line_col)
    df = lines.select(F.col(file_col).alias("log_file"), line.alias("line"))
    df = _with_groups(df, F.col("line"), MAIN_LAYOUT, MAIN_GROUPS, "_main")
    df = df.withColumn("_is_main", F.col("_main").isNotNull())
    # The common layout is only tried on lines the main layout rejected.
    rest = df.withColumn("_line2", F.when(~F.col("_is_main"), F.col("line")))
    df = _with_groups(rest, F.col("_line2"), COMMON_LAYOUT, COMMON_GROUPS, "_common")
    df = df.withColumn("_g", F.coalesce("_main", "_common")).drop("_main", "_common", "_line2")
    is_main = F.col("_is_main")

    def field(i: int) -> Column:
        return F.get(F.col("_g"), i)

    def main_only(c: Column) -> Column:
        return F.when(is_main, c)

    df = df.withColumn("_ips", main_only(F.split(field(12), ", ")))
    df = df.select(
        "log_file",
        "line",
        field(0).alias("ipaddress"),
        field(1).alias("clientidentd"),
        field(2).alias("userid"),
        parse_log_time(field(3)).alias("event_time"),
        field(4).alias("method"),
        field(5).alias("endpoint"),
        field(6).alias("protocol"),
        field(7).try_cast("int").alias("response_code"),
        F.when(field(8) != "-", field(8)).try_cast("bigint").alias("content_size"),
        main_only(field(9)).alias("referrer"),
        main_only(field(10)).alias("agent"),
        main_only(field(11)).alias("duration"),
        *[F.try_element_at(F.col("_ips"), F.lit(i)).alias(f"ip{i}") for i in range(1, 5)],
    )
    return df.withColumn("parsed", F.col("event_time").isNotNull())


PARSED = "parsed"
REJECTED = "rejected"


def write_parsed_log(lines: DataFrame, path: str) -> str:
    """Parse and write one table: the parsed rows (``status`` is ``parsed``, raw
    line dropped) and the quarantine (``rejected``, only file and line kept
    verbatim). One scan and one write feed both. Rows are written as they are
    parsed: a folder for each status would have every task sort its rows first."""
    df = parse_access_log(spread(lines))
    fields = [c for c in ACCESS_LOG_COLUMNS if c != "log_file"]
    out = df.select(
        "log_file",
        F.when(~F.col("parsed"), F.col("line")).alias("line"),
        *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in fields],
        F.when(F.col("parsed"), F.lit(PARSED)).otherwise(F.lit(REJECTED)).alias("status"),
    )
    out.write.mode("overwrite").parquet(path)
    return path


def _written(spark: SparkSession, path: str) -> DataFrame:
    # The schema is declared: an empty log leaves no file to infer it from.
    fields = parse_access_log(spark.createDataFrame([], "log_file string, line string")).drop("parsed").schema
    return spark.read.schema(fields.add("status", "string")).parquet(path)


def read_parsed_log(spark: SparkSession, path: str) -> DataFrame:
    """The parsed rows of a table written by :func:`write_parsed_log`."""
    return _written(spark, path).where(F.col("status") == PARSED).select(*ACCESS_LOG_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a table written by :func:`write_parsed_log`."""
    return _written(spark, path).where(F.col("status") == REJECTED).select("log_file", "line")
