"""File sources and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import table_path


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one Parquet table of a folder of tables. Naming the columns keeps
    the scan's ReadSchema to what the job uses."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write a result as Parquet; ``overwrite`` replaces the folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Comma-separated text that keeps every value: NULL is \\N and empty text is "",
# quotes are doubled, and quoted fields may hold separators and line breaks.
CSV_OPTIONS = {
    "nullValue": "\\N", "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` at ``path`` as table ``name`` of the session's catalog, dealt
    over ``buckets`` by ``key`` and sorted by it. Tables with equally many
    buckets are joined on their keys without a shuffle, so this pays for large
    tables that are joined again and again.

    One task writes each bucket. A table in which one key holds a large share of
    the rows is better left plain, where Spark splits that key's join."""
    dealt = df.repartition(buckets, key)
    dealt.write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files under ``path``, with the file each
    line came from (``log_file``) and the line text (``line``). Only a line
    feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """CSV with a header row and declared column names and types."""
    return spark.read.options(header=True, sep=sep, **CSV_OPTIONS).schema(schema).csv(path)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless lookup file; every column is text, named by position."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.options(sep=sep, **CSV_OPTIONS).schema(schema).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON lines with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> str:
    """Write ``label`` and an array of feature values as LibSVM text:
    ``label idx:value ...`` with 1-based indices of the non-zero values."""
    pairs = F.filter(
        F.transform(F.col(features), lambda v, i: F.struct((i + 1).alias("i"), v.alias("v"))),
        lambda p: p["v"] != 0,
    )
    text = F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("string")))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_join(text, " "))
    df.select(F.trim(line).alias("value")).write.mode("overwrite").text(path)
    return path


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LibSVM text to ``(label double, features vector)`` of fixed width."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


# An edge line: digits, one tab, digits; an optional trailing carriage return.
EDGE_PATTERN = r"^([0-9]+)\t([0-9]+)\r?\z"


def read_edges(lines: DataFrame, column: str = "line", max_id: int | None = None) -> tuple[DataFrame, Observation]:
    """Parse a tab-separated edge list into ``(prod_i, prod_j, x_ij = 1.0)``.

    Lines starting with ``#`` are comments. Other lines that do not fit the
    layout are skipped and counted: ``observation.get["skipped"]`` has their
    number once the edges have been read, without a pass of its own. With
    ``max_id`` only edges whose two ids are below it are kept.
    """
    line = F.col(column)
    is_comment = line.startswith("#")
    fits = line.rlike(EDGE_PATTERN)
    parsed = lines.select(
        F.regexp_extract(line, EDGE_PATTERN, 1).try_cast("bigint").alias("prod_i"),
        F.regexp_extract(line, EDGE_PATTERN, 2).try_cast("bigint").alias("prod_j"),
        fits.alias("_fits"),
        is_comment.alias("_comment"),
    )
    good = F.col("_fits") & F.col("prod_i").isNotNull() & F.col("prod_j").isNotNull()
    skipped = Observation()
    counted = parsed.observe(skipped, F.count_if(~F.col("_comment") & ~good).alias("skipped"))
    edges = counted.where(good & ~F.col("_comment")).select("prod_i", "prod_j", F.lit(1.0).alias("x_ij"))
    if max_id is not None:
        edges = edges.where((F.col("prod_i") < max_id) & (F.col("prod_j") < max_id))
    return edges, skipped
