"""For each vector of one table, the vectors of another with the largest dot products.

All vectors are non-negative, as factors of counts are. The largest entries of
each coordinate are few, and known to every task; they give each row a score that
its best partners reach at least. The rest is compared in blocks, and a row meets
only those blocks whose largest coordinates could beat that score. So the result is
exact, while most rows never meet most blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path

LEADERS = 100
CHUNK = 500
LEFT_ROWS = 2_000
# Rounding may put a sum of products slightly above the bound made in another order.
SLACK = 1 + 1e-9
# Below every score: for what may not be suggested, and for rows without a least score.
NONE = -1.0


def _best(ids, vectors, linked, sizes, others, matrix, k, least):
    """(rows, columns, scores) of up to ``k`` best ``others`` for each row that score
    more than its ``least``, without itself and what it is linked with; a few hundred
    rows at a time."""
    order = np.argsort(others)
    ends = np.cumsum(sizes)
    for a in range(0, len(ids), CHUNK):
        b = min(a + CHUNK, len(ids))
        scores = vectors[a:b] @ matrix.T
        barred = np.concatenate([linked[ends[a] - sizes[a] : ends[b - 1]], ids[a:b]])
        rows = np.concatenate([np.repeat(np.arange(b - a), sizes[a:b]), np.arange(b - a)])
        at = order[np.minimum(np.searchsorted(others, barred, sorter=order), len(others) - 1)]
        hit = others[at] == barred
        scores[rows[hit], at[hit]] = NONE
        over = scores > least[a:b, None]
        # Few rows have more than k left, and only those need their best picked out.
        many = np.flatnonzero(np.count_nonzero(over, axis=1) > k)
        if len(many):
            over[many] = False
            over[many[:, None], np.argpartition(-scores[many], k - 1, axis=1)[:, :k]] = True
        rows, columns = np.nonzero(over)
        yield a + rows, columns, scores[rows, columns]


def _near_rows(vectors: DataFrame) -> DataFrame:
    """Rows with the same largest coordinate, and it of similar size, side by side."""
    top = F.array_max("vector")
    return vectors.repartitionByRange(F.array_position("vector", top), top, "id").sortWithinPartitions(F.array_position("vector", top), top, "id")


def top_products(left: DataFrame, right: DataFrame, linked: DataFrame, k: int = 10, leaders: int = LEADERS) -> DataFrame:
    """``(id, rank, other, score)``: the ``k`` rows of ``right`` (id, vector) with the
    largest dot product for each row of ``left`` (id, vector), except the row of the
    same id and those that ``linked`` (id, other) names. Ties go to the smaller id
    where both were compared; ids are unique on each side."""
    spark = left.sparkSession
    width = (right.agg(F.max(F.size("vector"))).first()[0]) or 0
    first = {r.id: r.vector for c in range(width) for r in right.orderBy(F.desc(F.get("vector", F.lit(c))), "id").limit(leaders).collect()}
    lead_ids, lead = np.array(list(first), np.int64), np.array(list(first.values())).reshape(len(first), width)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # The left side's blocks are smaller: each is worked on in one task, with all that it is linked with.
            size = LEFT_ROWS if "linked" in batch else max(1, len(batch))
            for pdf in (batch[i : i + size] for i in range(0, len(batch), size)):
                ids, matrix = pdf["id"].to_numpy(np.int64), np.stack(pdf["vector"])
                row = {"block": ids[0], "ids": ids.tobytes(), "vectors": matrix.tobytes(), "top": matrix.max(axis=0)}
                if "linked" in pdf:
                    sizes, least = pdf["linked"].map(len).to_numpy(np.int64), np.full(len(ids), NONE)
                    others = np.concatenate(pdf["linked"].to_list()).astype(np.int64)
                    for rows, _, scores in _best(ids, matrix, others, sizes, lead_ids, lead, k, least.copy()):
                        found = pd.Series(scores).groupby(rows).agg(["size", "min"])
                        full = found[found["size"] == k]
                        least[full.index] = full["min"]
                    # The blocks in which a partner might score more than the least of a row.
                    meets = right_blocks[(matrix @ right_tops.T * SLACK > least[:, None]).any(axis=0)]
                    row |= {"linked": others.tobytes(), "sizes": sizes.tobytes(), "least": least.tobytes(), "meets": meets}
                yield pd.DataFrame([row])

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                ids, linked, sizes = (np.frombuffer(x, np.int64) for x in (r.ids, r.linked, r.sizes))
                least = np.frombuffer(r.least)
                others, matrix = (lead_ids, lead) if r.r_ids is None else (np.frombuffer(r.r_ids, np.int64), np.frombuffer(r.r_vectors).reshape(-1, width))
                vectors = np.frombuffer(r.vectors).reshape(-1, width)
                if r.r_ids is None:  # here the rows that set the least score are found again
                    least = np.where(least > NONE, np.nextafter(least, NONE), NONE)
                else:
                    able = vectors @ matrix.max(axis=0) * SLACK > least
                    linked = linked[np.repeat(able, sizes)]
                    ids, vectors, sizes, least = ids[able], vectors[able], sizes[able], least[able]
                for rows, columns, scores in _best(ids, vectors, linked, sizes, others, matrix, k, least):
                    yield pd.DataFrame({"id": ids[rows], "other": others[columns], "score": scores})

    if not first:
        return spark.createDataFrame([], "id long, rank int, other long, score double")
    columns = "block long, ids binary, vectors binary, top array<double>"
    rest = right.join(F.broadcast(spark.createDataFrame([(i,) for i in first], "id long")), "id", "left_anti")
    rights = stored(_near_rows(rest.select("id", "vector")).mapInPandas(blocks, columns), "right-blocks")
    # One row for thousands of vectors.
    tops = rights.select("block", "top").collect()
    right_blocks, right_tops = np.array([r.block for r in tops], np.int64), np.array([r.top for r in tops]).reshape(len(tops), width)

    partners = linked.groupBy("id").agg(F.collect_set("other").alias("linked"))
    rows = left.join(partners, "id", "left").select("id", "vector", F.coalesce("linked", F.array().cast("array<bigint>")).alias("linked"))
    lefts = stored(_near_rows(rows).mapInPandas(blocks, f"{columns}, linked binary, sizes binary, least binary, meets array<bigint>"), "left-blocks")

    pairs = lefts.select("block", F.explode("meets").alias("r_block"))
    found = rights.select(F.col("block").alias("r_block"), F.col("ids").alias("r_ids"), F.col("vectors").alias("r_vectors"))
    work = lefts.join(pairs.join(found, "r_block").drop("r_block"), "block").unionByName(lefts, allowMissingColumns=True)
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    return (
        work.select("ids", "vectors", "linked", "sizes", "least", "r_ids", "r_vectors").mapInPandas(scored, "id long, other long, score double")
        .withColumn("rank", best).where(F.col("rank") <= k).select("id", "rank", "other", "score")
    )
