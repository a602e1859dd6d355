"""Least squares with planted weights on a seeded random matrix, and a Hyperband
search of the ridge penalty on features of the digit images."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import keyed_uniform
from tessera.ml.elastic import product_sums
from tessera.ml.regression import fit_ols, hyperband
from tessera.operators import matrix as mx
from tessera.plans.digits import PIXELS, digits, random_matrix

PLANTED = [(j + 1) / 10 for j in range(10)]
SPLIT_SEED = 13
VALIDATION_SHARE = 0.2
TRAIN_PARTS = 9
REG_RANGE = (0.0, 20.0)


def least_squares(m: DataFrame, y: str = "y", intercept: bool = False):
    """``lm(X, y)``: coefficients of the least-squares fit of ``y`` on the
    matrix rows (no intercept by default)."""
    data = m.select(array_to_vector("values").alias("features"), F.col(y).cast("double").alias("label"))
    return fit_ols(data, intercept=intercept)


def least_squares_planted(spark: SparkSession, root: str) -> DataFrame:
    """Recover w[j] = (j + 1) / 10 from y = X w exactly."""
    m = random_matrix(spark, root).withColumn("y", mx.dot("values", PLANTED))
    model = least_squares(m)
    return spark.createDataFrame(
        [(j, float(v)) for j, v in enumerate(model.coefficients.toArray())], "j int, weight double"
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def field_means(pixels: pd.Series) -> pd.Series:
    """Mean brightness, 0 to 1, of the 98 fields of 4 by 2 pixels of a 28 by 28 image."""
    images = np.frombuffer(b"".join(pixels), np.uint8).reshape(len(pixels), 7, 4, 14, 2)
    return pd.Series(list(images.mean(axis=(2, 4)).reshape(len(pixels), -1) / 255))


def hyperband_ridge_search(spark: SparkSession, root: str) -> DataFrame:
    """Search the ridge penalty in [0, 20] for a linear fit of the digit on the
    brightness of 98 fields of its image, against a held-out validation set; one
    row with the best penalty, its validation error, budget and weights.

    Images without a label or with missing pixels are left out."""
    draw = keyed_uniform(SPLIT_SEED, F.col("image_id"))
    # Part -1 validates; the others share the training rows evenly.
    part = F.floor((draw - VALIDATION_SHARE) / (1 - VALIDATION_SHARE) * TRAIN_PARTS)
    part = F.when(draw < VALIDATION_SHARE, -1).otherwise(part).cast("int")
    images = digits(spark, root, ["image_id", "label", "pixels"]).where(F.length("pixels") == PIXELS).where("label IS NOT NULL")
    sums = product_sums(images.select("label", part.alias("part"), field_means("pixels").alias("fields")), "fields", "label", F.col("part"))
    val = sums.pop(-1, None)
    best = hyperband([sums[i] for i in sorted(sums)], val, *REG_RANGE) if val and sums else None
    schema = "best_reg double, val_rmse double, budget int, candidates_fitted int, intercept double, weights array<double>"
    if best is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        [(best["reg"], best["val_rmse"], best["budget"], best["tried"], best["intercept"], best["weights"])],
        schema,
    )
