"""A versioned table on plain Parquet.

Layout under ``root``::

    data/version=N/      the rows written by version N
    staging/version=N/   the same before the version is committed
    history/             one Parquet row per committed version

A version is either a *base* (a full copy of the table, written by create,
delete, update or merge) or an *append* (only the new rows). Version v reads
the last base at or before v plus the appends after it up to v. A version
exists once its history row is written; then its rows move from staging to
data. Staged rows of an interrupted commit are never read and are replaced when
that version is written again. A commit interrupted before the move is finished
by the next handle. So ``data`` only ever holds committed rows, each once, and
a stream may follow it.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.tables.corrections import SchemaMismatch, enforce_schema, evolve_schema

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("schema_json", T.StringType()),
])

__all__ = ["SchemaMismatch", "VersionedTable"]


def later(valid_from: datetime | None, ts: datetime) -> bool:
    """Whether a collected time (in this process's zone) is after ``ts``."""
    at = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return valid_from is not None and valid_from.timestamp() > at.timestamp()


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows at ``path``, or none where it doesn't exist. Any other
    error is raised: an unreadable table is not a missing one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """Handle on a versioned table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached_log: list | None = None

    # ------------------------------------------------------------ metadata
    def _data(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def history(self) -> DataFrame:
        """One row per committed version, ascending."""
        return read_if_exists(self.spark, f"{self.root}/history", HISTORY_SCHEMA).orderBy("version")

    def _publish(self, version: int) -> None:
        """Move the staged rows of a committed version to its data folder."""
        jvm = self.spark._jvm.org.apache.hadoop.fs
        staged, data = jvm.Path(f"{self.root}/staging/version={version}"), jvm.Path(self._data(version))
        store = staged.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if store.exists(staged) and not store.exists(data):
            store.mkdirs(data.getParent())
            if not store.rename(staged, data):
                raise OSError(f"can't move {staged} to {data}")

    def _log(self) -> list:
        # The history is metadata-sized: one short row per version. It is read
        # once per handle and extended by this handle's own commits.
        if self._cached_log is None:
            self._cached_log = sorted(self.history().collect(), key=lambda r: r.version)
            if self._cached_log:
                self._publish(self._cached_log[-1].version)
        return self._cached_log

    def refresh(self) -> None:
        """Forget the cached history (another writer may have committed)."""
        self._cached_log = None

    def exists(self) -> bool:
        return bool(self._log())

    def latest_version(self) -> int | None:
        log = self._log()
        return max(r.version for r in log) if log else None

    def schema(self, version: int | None = None) -> T.StructType:
        log = self._log()
        if not log:
            raise ValueError(f"no table at {self.root}")
        v = max(r.version for r in log) if version is None else version
        row = [r for r in log if r.version <= v][-1]
        return T.StructType.fromJson(json.loads(row.schema_json))

    # ------------------------------------------------------------ writes
    def _commit(self, df: DataFrame, operation: str, kind: str, schema: T.StructType,
                source_rows: int | None, valid_from: datetime | None) -> int:
        log = self._log()
        version = (max(r.version for r in log) + 1) if log else 0
        staged = f"{self.root}/staging/version={version}"
        df.write.mode("overwrite").parquet(staged)
        written = self.spark.read.schema(df.schema).parquet(staged).count()
        rows_after = written if kind == "base" else (log[-1].rows_after + written)
        row = (version, operation, kind, source_rows, rows_after,
               datetime.now(timezone.utc).replace(tzinfo=None), valid_from, schema.json())
        entry = self.spark.createDataFrame([row], HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/history")
        self._publish(version)
        self._cached_log = log + entry.collect()
        return version

    def create(self, df: DataFrame, source_rows: int | None = None, replace: bool = False) -> int:
        """Version 0 from a query result. With ``replace`` an existing table
        gets a new base version instead of an error."""
        if self.exists() and not replace:
            raise ValueError(f"table exists at {self.root}")
        return self._commit(df, "create", "base", df.schema, source_rows, None)

    def append(self, df: DataFrame, merge_schema: bool = False, source_rows: int | None = None,
               valid_from: datetime | None = None) -> int:
        """Add rows as a new version. An extra column raises
        :class:`SchemaMismatch` (and writes nothing) unless ``merge_schema``
        widens the table; older rows then read the new column as NULL."""
        schema = self.schema()
        if merge_schema:
            schema = evolve_schema(schema, df)
        rows = enforce_schema(df, schema)
        return self._commit(rows, "append", "append", schema, source_rows, valid_from)

    def overwrite(self, df: DataFrame, operation: str, source_rows: int | None = None,
                  valid_from: datetime | None = None) -> int:
        """A correction (delete, update, merge): a new base version."""
        schema = self.schema()
        return self._commit(enforce_schema(df, schema), operation, "base", schema, source_rows, valid_from)

    # ------------------------------------------------------------ reads
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (latest when None): only that
        version's folders are read, with the schema it had then."""
        log = self._log()
        if not log:
            raise ValueError(f"no table at {self.root}")
        v = max(r.version for r in log) if version is None else version
        upto = [r for r in log if r.version <= v]
        if not upto:
            raise ValueError(f"version {version} does not exist")
        parts = [r for r in upto if r.version in set(self._parts(v))]
        schema = T.StructType.fromJson(json.loads(upto[-1].schema_json))
        frames = []
        for r in parts:
            part = self.spark.read.parquet(self._data(r.version))
            frames.append(part.select(
                *[(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in schema]
            ))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def version_at(self, ts: datetime) -> int:
        """Newest version whose ``valid_from`` is at or before ``ts``; a
        version without one (such as the first) counts as older than any time.
        ``ts`` is in UTC unless it names a zone."""
        log = self._log()
        ok = [r.version for r in log if not later(r.valid_from, ts)]
        return max(ok) if ok else 0

    def read_as_of(self, ts: datetime) -> DataFrame:
        """The table as it stood at time ``ts``."""
        return self.read(self.version_at(ts))

    def _parts(self, version: int) -> list[int]:
        upto = [r for r in self._log() if r.version <= version]
        base = max(r.version for r in upto if r.kind == "base")
        return [r.version for r in upto if r.version >= base]

    def detail(self, version: int | None = None) -> DataFrame:
        """One row: version, column count, rows, files and bytes of the
        files holding that version."""
        v = self.latest_version() if version is None else version
        n_cols = len(self.schema(v).fields)
        paths = [self._data(p) for p in self._parts(v)]
        rows = self.spark.read.parquet(*paths).count()  # from the files' footers
        # Without the content column, this lists the files and reads none.
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
        return files.agg(
            F.lit(v).cast("int").alias("version"),
            F.lit(n_cols).cast("int").alias("num_columns"),
            F.lit(rows).cast("bigint").alias("num_rows"),
            F.count(F.lit(1)).alias("num_files"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
        )
