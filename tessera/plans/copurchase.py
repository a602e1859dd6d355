"""Co-purchase edges from raw edge-list text, and the product-matrix size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import hex_prefix_uint
from tessera.operators.top_products import top_products
from tessera.session import work_path
from tessera.sources.files import read_edges, read_table


log = logging.getLogger(__name__)


def copurchase_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges ``(prod_i, prod_j, x_ij = 1.0)``; repeats and self-loops kept. They
    are written as a table, and the number of skipped lines is logged."""
    edges, skipped = read_edges(read_table(spark, root, "copurchase_lines", ["line"]))
    path = work_path(spark, "edges")
    edges.write.parquet(path)
    log.info("%d lines are neither an edge nor a comment", skipped.get["skipped"])
    return spark.read.schema(edges.schema).parquet(path)


def matrix_dimension(edges: DataFrame) -> DataFrame:
    """Size of the square matrix the edges imply (largest id + 1, not a
    distinct count) and the edge count, in one aggregation."""
    return edges.agg(
        (F.greatest(F.max("prod_i"), F.max("prod_j")) + 1).alias("dimension"),
        F.count(F.lit(1)).alias("edges"),
    )


def copurchase_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Product-matrix dimension and edge count."""
    return matrix_dimension(read_edges(read_table(spark, root, "copurchase_lines", ["line"]))[0])


def recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most closely tied to each product: of all edges that
    touch either of two products, the share that joins them. Direction doesn't
    count, self-loops are left out, ties go to the smaller id.

    The score is computed once for each pair. Spark cuts a product's partners
    to the best ``k`` of each task before it shuffles them, so a product with
    very many partners doesn't fill one task."""
    times = edges.where("prod_i != prod_j").groupBy(F.least("prod_i", "prod_j").alias("a"), F.greatest("prod_i", "prod_j").alias("b"))
    pairs = times.agg(F.count(F.lit(1)).alias("times"))
    touched = pairs.select(F.explode(F.array("a", "b")).alias("p"), "times").groupBy("p").agg(F.sum("times").alias("d"))
    scored = pairs.join(touched.toDF("a", "da"), "a").join(touched.toDF("b", "db"), "b").withColumn(
        "score", F.col("times") / (F.col("da") + F.col("db") - F.col("times"))
    )
    ways = F.array(*(F.struct(F.col(x).alias("product"), F.col(y).alias("recommended")) for x, y in ("ab", "ba")))
    best = Window.partitionBy("product").orderBy(F.desc("score"), "recommended")
    return (
        scored.select(F.inline(ways), "times", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("product", "rank", "recommended", "times", "score")
    )


def copurchase_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommended products for every product bought with another."""
    return recommendations(copurchase_edges(spark, root))


def factorise(edges: DataFrame, factors: int = 10, turns: int = 10) -> DataFrame:
    """``(side, product, factors)``: non-negative factors W ('from') and H ('to')
    with W H' close to the edge weights, by multiplicative updates that lower
    the Kullback-Leibler divergence.

    Only cells with an edge take part in the updates: the rest enters through
    the column sums of the factors. Each half-turn is written, so the plan stays
    short and a lost executor costs one half-turn."""
    spark = edges.sparkSession
    ks = range(factors)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def start(column: str, name: str) -> DataFrame:
        draw = lambda k: (hex_prefix_uint(F.concat(F.lit(f"{name}:"), F.col(column).cast("string"), F.lit(f":{k}"))) + 1) / F.lit(2.0**32)
        return stored(cells.select(column).distinct().select(column, F.array(*map(draw, ks)).alias(name)), name)

    def updated(fixed: str, moving: str, column: str) -> DataFrame:
        totals = sides[fixed].agg(*(F.sum(F.get(fixed, F.lit(k))) for k in ks)).first()
        product = F.aggregate(F.zip_with("W", "H", lambda w, h: w * h), F.lit(0.0), lambda a, x: a + x)
        # The moving side joins last, by the column that the pulls are then added up by:
        # the cells are dealt out by it once for both.
        other = "prod_j" if column == "prod_i" else "prod_i"
        ratios = cells.join(sides[fixed], other).join(sides[moving], column).withColumn("ratio", F.try_divide("x", product))
        pulls = ratios.groupBy(column).agg(F.array(*(F.sum(F.get(fixed, F.lit(k)) * F.col("ratio")) for k in ks)).alias("pull"))
        # A factor that has faded to nothing on the fixed side stays at nothing.
        moved = [F.get(moving, F.lit(k)) * F.coalesce(F.get("pull", F.lit(k)), F.lit(0.0)) / total if total else F.lit(0.0) for k, total in enumerate(totals)]
        return stored(sides[moving].join(pulls, column).select(column, F.array(*moved).alias(moving)), moving)

    cells = stored(edges.groupBy("prod_i", "prod_j").agg(F.sum("x_ij").alias("x")), "cells")
    sides = {"W": start("prod_i", "W"), "H": start("prod_j", "H")}
    for _ in range(turns):
        sides["H"] = updated("W", "H", "prod_j")
        sides["W"] = updated("H", "W", "prod_i")
    cut = lambda name: F.transform(name, lambda v: F.when(v < 1e-12, 0.0).otherwise(v)).alias("factors")
    return stored(
        sides["W"].select(F.lit("from").alias("side"), F.col("prod_i").alias("product"), cut("W"))
        .unionByName(sides["H"].select(F.lit("to").alias("side"), F.col("prod_j").alias("product"), cut("H"))), "factors"
    )


def copurchase_factors(spark: SparkSession, root: str) -> DataFrame:
    """Ten hidden factors for each side of every product, as a table."""
    return factorise(copurchase_edges(spark, root))


def new_pairs(factors: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products that its factors rate highest among
    those never bought with it, in either direction."""
    side = lambda name: factors.where(F.col("side") == name).select(F.col("product").alias("id"), F.col("factors").alias("vector"))
    ways = F.array(*(F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in (("prod_i", "prod_j"), ("prod_j", "prod_i"))))
    best = top_products(side("from"), side("to"), edges.select(F.inline(ways)), k)
    return best.select(F.col("id").alias("product"), "rank", F.col("other").alias("suggested"), "score")


def copurchase_new_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ten products to suggest with every product, none of them bought with it yet."""
    edges = copurchase_edges(spark, root)
    return new_pairs(factorise(edges), edges)
