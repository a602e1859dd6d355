"""Dense matrices as ``(row_id bigint, values array<double>)``: tall and
narrow, one row per matrix row, so a matrix of any height spreads over the
cluster while each row stays small. Cell-wise work uses array expressions
(``transform``, ``zip_with``, ``aggregate``) evaluated per row; two
matrices meet by a join on ``row_id``."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import keyed_uniform


def row_total(values: str = "values") -> Column:
    """Sum of the cells of a row."""
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def row_sums(m: DataFrame) -> DataFrame:
    """``rowSums``: sum of each row."""
    return m.select("row_id", row_total().alias("total"))


def dot(values: str, w: Sequence[float]) -> Column:
    """Product of a narrow row with the weights ``w``."""
    return F.aggregate(F.zip_with(values, F.array(*map(F.lit, w)), lambda x, v: x * v), F.lit(0.0), lambda a, x: a + x)


def matmul_vector(m: DataFrame, w: Sequence[float]) -> DataFrame:
    """``X %*% w`` for a small weight vector. A row is hundreds of values
    wide, and an array lambda would run interpreted per element; here each
    Arrow batch of rows becomes one NumPy matrix product, with ``w``
    (bounded by the column count) shipped in the function."""
    wv = np.asarray(w, dtype=np.float64)

    @F.pandas_udf("double")
    def product(values: pd.Series) -> pd.Series:
        if values.empty:
            return pd.Series([], dtype="float64")
        width = len(wv)
        # A NULL row or cell gives a NULL product, as in SQL arithmetic.
        rows = np.stack([np.full(width, np.nan) if v is None else np.asarray(v, dtype=np.float64) for v in values])
        out = pd.Series(rows @ wv)
        return out.where(~np.isnan(rows).any(axis=1), None)

    return m.select("row_id", product("values").alias("y"))


def matmul(m: DataFrame, right: np.ndarray) -> DataFrame:
    """``X %*% W`` for a matrix ``W`` small enough to travel with each task: (row_id,
    values) with one value for each of its columns. A row that is NULL or has a
    NULL cell gives NULL. Rows must be as wide as ``W`` is high."""
    w = np.asarray(right, dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("values")
            whole = np.array([v.is_valid and not v.values.null_count for v in values], bool)
            cells = values.filter(pa.array(whole)).flatten().to_numpy(zero_copy_only=False)
            if len(cells) != whole.sum() * len(w):
                raise ValueError(f"rows must have {len(w)} values")
            places = np.concatenate([[0], np.cumsum(whole)]).astype(np.int32) * w.shape[1]
            product = pa.array((cells.reshape(-1, len(w)) @ w).ravel())
            offsets = pa.array(places, mask=np.append(~whole, False))
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.ListArray.from_arrays(offsets, product)], ["row_id", "values"])

    rows = m.select(F.col("row_id").cast("long"), F.col("values").cast("array<double>"))
    return rows.mapInArrow(run, "row_id long, values array<double>")


def relu_cells(values: str, shift: float) -> Column:
    """``max(x - shift, 0)`` for each cell; a NULL cell stays NULL."""
    return F.transform(values, lambda x: F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x - shift, F.lit(0.0))))


def relu(m: DataFrame, shift: float = 0.0) -> DataFrame:
    """Cell-wise ``max(x - shift, 0)``."""
    return m.select("row_id", relu_cells("values", shift).alias("values"))


def count_equal_cells(rows: DataFrame, a: str, b: str, tol: float = 1e-12) -> DataFrame:
    """Cells of the array columns ``a`` and ``b`` equal within ``tol``, and the
    total cell count of ``a``. Matrices from different tables are first joined
    on ``row_id``."""
    eq = F.zip_with(a, b, lambda x, y: F.when(F.abs(x - y) <= tol, 1).otherwise(0))
    return rows.agg(
        F.coalesce(F.sum(F.aggregate(eq, F.lit(0), lambda s, x: s + x)), F.lit(0)).cast("bigint").alias("equal_cells"),
        F.coalesce(F.sum(F.size(a)), F.lit(0)).cast("bigint").alias("total_cells"),
    )


def axpy(rows: DataFrame, a: float, x: str, y: str) -> DataFrame:
    """``a * X + Y`` cell-wise for the array columns ``x`` and ``y``."""
    return rows.select("row_id", F.zip_with(x, y, lambda p, q: F.lit(a) * p + q).alias("values"))


def random_matrix(spark: SparkSession, rows: int, cols: int, seed: int, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Uniform random matrix; cell (r, c) is a keyed draw of ``seed:r:c``, so
    the matrix is the same on any cluster and any partitioning."""
    r = spark.range(rows).select(F.col("id").alias("row_id"))
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(cols - 1)),
        lambda c: F.lit(lo) + F.lit(hi - lo) * keyed_uniform(seed, F.col("row_id"), c),
    )
    return r.select("row_id", cells.alias("values"))


def matrix_cells(m: DataFrame) -> DataFrame:
    """Non-zero cells as 1-based ``(i, j, value)``."""
    # The outer form gives a missing value for an empty row, which the filter drops. Spark
    # adds a filter on "values" below the plain form, and so computes them twice.
    return m.select("row_id", F.posexplode_outer("values").alias("pos", "value")).where(F.col("value") != 0).select(
        (F.col("row_id") + 1).alias("i"), (F.col("pos") + 1).cast("bigint").alias("j"), "value"
    )


def shape_of(m: DataFrame) -> dict:
    """Rows and the smallest and largest row width (metadata-sized)."""
    r = m.agg(F.count(F.lit(1)).alias("rows"), F.min(F.size("values")).alias("lo"), F.max(F.size("values")).alias("hi")).collect()[0]
    return {"rows": r.rows, "min_cols": r.lo, "max_cols": r.hi}


def write_shape(spark: SparkSession, path: str, rows: int, cols: int, fmt: str) -> None:
    """Side file with the declared shape and format (one JSON object)."""
    spark.createDataFrame([(rows, cols, fmt)], "rows long, cols int, format string").coalesce(1).write.mode(
        "overwrite"
    ).json(path)


def read_shape(spark: SparkSession, path: str) -> dict:
    row = spark.read.schema("rows long, cols int, format string").json(path).collect()[0]
    return {"rows": row.rows, "cols": row.cols, "format": row.format}


def write_cells(m: DataFrame, path: str) -> str:
    """Write non-zero cells as space-separated ``i j value`` text plus a
    shape side file at ``path + '.mtd'``."""
    spark = m.sparkSession
    s = shape_of(m)
    matrix_cells(m).write.mode("overwrite").option("sep", " ").csv(path)
    write_shape(spark, path + ".mtd", s["rows"], s["max_cols"] or 0, "text")
    return path


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("i bigint, j bigint, value double").option("sep", " ").csv(path)


def write_matrix_csv(m: DataFrame, path: str) -> str:
    """Write the matrix as headerless comma-separated text, one line per row
    in ``row_id`` order (a range-partitioned sort writes ordered part
    files), and the shape side file ``path + '.mtd'``."""
    spark = m.sparkSession
    s = shape_of(m)
    if s["min_cols"] != s["max_cols"]:
        raise ValueError(f"ragged matrix: row widths {s['min_cols']}..{s['max_cols']}")
    line = F.array_join(F.transform("values", lambda x: x.cast("string")), ",")
    m.select("row_id", line.alias("value")).orderBy("row_id").drop("row_id").write.mode("overwrite").text(path)
    write_shape(spark, path + ".mtd", s["rows"], s["max_cols"] or 0, "csv")
    return path


def read_matrix_csv(spark: SparkSession, path: str, shape: dict | None = None) -> DataFrame:
    """Read headerless numeric CSV back as ``(row_id, values)``.

    Row ids are the line positions: lines are numbered within each file
    split (a window bounded by the split size), and split offsets come from
    per-split line counts (one small row per split). The shape comes from
    the side file (or ``shape``); a row or column count that differs from it
    raises ``ValueError``.
    """
    declared = shape or read_shape(spark, path + ".mtd")
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_s"),
        F.monotonically_increasing_id().alias("_o"),
        F.col("value"),
    ).where(F.length("value") > 0)
    splits = raw.groupBy("_f", "_s").agg(F.count(F.lit(1)).alias("_n"))
    off = splits.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_f", "_s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    w = Window.partitionBy("_f", "_s").orderBy("_o")
    vals = F.transform(F.split("value", ","), lambda t: t.cast("double"))
    m = raw.join(off, ["_f", "_s"]).select(
        (F.col("_off") + F.row_number().over(w) - 1).cast("bigint").alias("row_id"), vals.alias("values")
    )
    s = shape_of(m)
    if s["rows"] != declared["rows"] or (s["rows"] and (s["min_cols"] != declared["cols"] or s["max_cols"] != declared["cols"])):
        raise ValueError(f"matrix at {path} does not match its declared shape {json.dumps(declared)}: {s}")
    return m
