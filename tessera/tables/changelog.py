"""A keyed table kept as one full copy plus correction batches, resolved
when read (merge on read).

Layout under ``root``::

    base/              the full table at version 0
    changes/batch=N/   batch N's rows, reduced to the latest row per key
    history/           one Parquet row per committed version

Committing a batch writes only that batch, so a weekly correction costs
the size of the correction, not of the table. Reading version v reduces the
batches up to v to the last operation per key (a small aggregation) and
joins it once to the full copy. Row counts per version are kept
incrementally from the batch keys and the copy's key column.

Resolution rules for a key whose last operation up to v is in batch b:
a delete removes it; an upsert sets the corrected columns and keeps the
other columns from the full copy only if the key is in the copy and no
earlier batch deleted it (an insert after a delete starts empty). Keys no
batch touches are read from the copy unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables.versioned import HISTORY_SCHEMA, later, read_if_exists

ORDER = ["changed_at", "update_id"]


class ChangeLogTable:
    def __init__(self, spark: SparkSession, root: str, key: str, set_columns: Sequence[str],
                 op: str = "op", batch: str = "batch_no"):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.set_columns, self.op, self.batch = key, list(set_columns), op, batch
        self._cached: list | None = None

    # ------------------------------------------------------------ history
    def history(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.root}/history", HISTORY_SCHEMA).orderBy("version")

    def _log(self) -> list:
        if self._cached is None:
            self._cached = sorted(self.history().collect(), key=lambda r: r.version)
        return self._cached

    def exists(self) -> bool:
        return bool(self._log())

    def latest_version(self) -> int | None:
        log = self._log()
        return log[-1].version if log else None

    def _record(self, version: int, operation: str, source_rows, rows_after: int, valid_from, schema_json: str):
        row = (version, operation, "base" if version == 0 else "change", source_rows, rows_after,
               datetime.now(timezone.utc).replace(tzinfo=None), valid_from, schema_json)
        entry = self.spark.createDataFrame([row], HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/history")
        self._cached = self._log() + entry.collect()

    # ------------------------------------------------------------ writes
    def create(self, df: DataFrame, source_rows: int | None = None) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/base")
        n = self.spark.read.parquet(f"{self.root}/base").count()
        self._record(0, "create", source_rows, n, None, df.schema.json())

    def _changes(self, upto: int) -> DataFrame | None:
        versions = [r.version for r in self._log() if 0 < r.version <= upto]
        if not versions:
            return None
        return self.spark.read.parquet(*[f"{self.root}/changes/{self.batch}={v}" for v in versions])

    def add_batch(self, number: int, rows: DataFrame, source_rows: int | None = None,
                  valid_from: datetime | None = None) -> None:
        """Commit correction batch ``number`` as the next version."""
        latest = rows.groupBy(self.key).agg(
            F.max_by(F.struct(self.op, *self.set_columns), F.struct(*ORDER)).alias("_r")
        ).select(self.key, "_r.*").withColumn(self.batch, F.lit(number))
        path = f"{self.root}/changes/{self.batch}={number}"
        latest.write.mode("overwrite").parquet(path)
        batch = self.spark.read.parquet(path)
        # Rows after = rows before + inserts - deletes, from the batch keys'
        # state just before this batch (metadata-sized counts).
        before = self._present(batch.select(self.key), number - 1)
        delta = batch.join(before, self.key, "left").agg(
            F.count_if((F.col(self.op) == "upsert") & ~F.coalesce(F.col("_present"), F.lit(False))).alias("ins"),
            F.count_if((F.col(self.op) == "delete") & F.coalesce(F.col("_present"), F.lit(False))).alias("dels"),
        ).collect()[0]
        prev = self._log()[-1]
        self._record(number, "merge", source_rows, prev.rows_after + delta.ins - delta.dels, valid_from,
                     self._log()[0].schema_json)

    def _present(self, keys: DataFrame, upto: int) -> DataFrame:
        """Whether each of ``keys`` exists at version ``upto``."""
        base_keys = self.spark.read.parquet(f"{self.root}/base").select(self.key).join(
            keys, self.key, "left_semi").select(self.key, F.lit(True).alias("_in_base"))
        state = keys.join(base_keys, self.key, "left")
        ch = self._changes(upto)
        if ch is not None:
            last = ch.join(keys, self.key, "left_semi").groupBy(self.key).agg(
                F.max_by(F.col(self.op), F.col(self.batch)).alias("_last_op"))
            state = state.join(last, self.key, "left")
        else:
            state = state.withColumn("_last_op", F.lit(None).cast("string"))
        present = F.when(F.col("_last_op").isNotNull(), F.col("_last_op") == "upsert").otherwise(
            F.coalesce(F.col("_in_base"), F.lit(False)))
        return state.select(self.key, present.alias("_present"))

    # ------------------------------------------------------------ reads
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (latest when None)."""
        v = self.latest_version() if version is None else version
        base = self.spark.read.parquet(f"{self.root}/base")
        ch = self._changes(v)
        if ch is None:
            return base
        last = ch.groupBy(self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in ch.columns if c != self.key]), F.col(self.batch)).alias("_l"),
            F.max(F.when(F.col(self.op) == "delete", F.col(self.batch))).alias("_last_delete"),
        ).select(self.key, "_l.*", "_last_delete")
        # Deleted before the last operation: a delete in an earlier batch.
        last = last.withColumn(
            "_fresh", F.coalesce(F.col("_last_delete") < F.col(self.batch), F.lit(False)) & (F.col(self.op) == "upsert")
        )
        renamed = last.select(
            F.col(self.key).alias("_k"), F.col(self.op).alias("_op"), F.col("_fresh"),
            *[F.col(c).alias(f"_s_{c}") for c in self.set_columns],
        )
        j = base.join(renamed, base[self.key] == renamed["_k"], "left")
        hit = F.col("_k").isNotNull()
        keep_others = ~F.coalesce(F.col("_fresh"), F.lit(False))
        cols = []
        for f in base.schema:
            if f.name == self.key:
                c = F.col(self.key)
            elif f.name in self.set_columns:
                c = F.when(hit, F.col(f"_s_{f.name}")).otherwise(F.col(f.name))
            else:
                c = F.when(keep_others, F.col(f.name))
            cols.append(c.cast(f.dataType).alias(f.name))
        kept = j.where(~hit | (F.col("_op") == "upsert")).select(*cols)
        present = base.select(F.col(self.key).alias("_k")).join(renamed.select("_k"), "_k", "left_semi")
        inserts = renamed.where(F.col("_op") == "upsert").join(present.distinct(), "_k", "left_anti")
        inserted = inserts.select(*[
            (F.col("_k") if f.name == self.key else F.col(f"_s_{f.name}") if f.name in self.set_columns else F.lit(None))
            .cast(f.dataType).alias(f.name)
            for f in base.schema
        ])
        return kept.unionByName(inserted)

    def version_at(self, ts: datetime) -> int:
        ok = [r.version for r in self._log() if not later(r.valid_from, ts)]
        return max(ok) if ok else 0

    def detail(self, version: int | None = None) -> DataFrame:
        """Version, columns, rows, and the files and bytes that hold it (the
        full copy plus the batches up to it)."""
        v = self.latest_version() if version is None else version
        row = [r for r in self._log() if r.version == v][0]
        paths = [f"{self.root}/base"] + [f"{self.root}/changes/{self.batch}={r.version}" for r in self._log() if 0 < r.version <= v]
        # Without the content column, this lists the files and reads none.
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths)
        n_cols = len(self.spark.read.parquet(f"{self.root}/base").columns)
        return files.agg(
            F.lit(v).cast("int").alias("version"), F.lit(n_cols).cast("int").alias("num_columns"),
            F.lit(row.rows_after).cast("bigint").alias("num_rows"),
            F.count(F.lit(1)).cast("bigint").alias("num_files"), F.sum("length").cast("bigint").alias("size_bytes"),
        )
