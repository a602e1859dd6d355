"""Running aggregates over a versioned table read as an append-only stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.publish import publisher, published
from tessera.tables.versioned import VersionedTable


class TableRewritten(RuntimeError):
    """The followed table had a correction (a new full copy); streaming it
    further would count its rows twice."""


def table_stream(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows of a versioned table as a stream: every data file of every
    version, in commit order, read once."""
    t = VersionedTable(spark, table_root)
    return (
        spark.readStream.schema(t.schema())
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{t.root}/data")
    )


def _guarded(spark: SparkSession, table_root: str, out: str):
    publish = publisher(spark, out)
    t = VersionedTable(spark, table_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        t.refresh()
        rewritten = [r.version for r in t.history().collect() if r.kind == "base" and r.version > 0]
        if rewritten:
            raise TableRewritten(f"table at {table_root} was rewritten at version(s) {rewritten}; it is not append-only")
        publish(batch, batch_id)

    return run


def start_state_sums(spark: SparkSession, table_root: str, checkpoint: str, out: str):
    """Start the running count and amount per state; returns the query."""
    sums = table_stream(spark, table_root).groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("amount")
    )
    return (
        sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_guarded(spark, table_root, out)).trigger(availableNow=True).start()
    )


def start_state_total(spark: SparkSession, table_root: str, state: str, checkpoint: str, out: str):
    """Start a second query on the same table: the running total for one
    state, with its own checkpoint."""
    total = table_stream(spark, table_root).where(F.col("addr_state") == state).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("amount")
    ).select(F.lit(state).alias("addr_state"), "loans", "amount")
    return (
        total.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(_guarded(spark, table_root, out)).trigger(availableNow=True).start()
    )


def drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = ["TableRewritten", "drain", "published", "start_state_sums", "start_state_total", "table_stream"]
