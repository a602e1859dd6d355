"""Rotation augmentation: each image becomes several rotated copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import hex_prefix_uint


def rotate_batch(images: np.ndarray, angles_deg: np.ndarray) -> np.ndarray:
    """Rotate a stack of square images (B x H x W, uint8) about their centres
    by whole-degree angles with bilinear sampling and zero fill. Angle 0
    returns the input unchanged."""
    _, h, w = images.shape
    out = np.zeros_like(images)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    for angle in np.unique(angles_deg):
        same = angles_deg == angle
        if angle == 0:
            out[same] = images[same]
            continue
        c, s = np.cos(np.deg2rad(angle)), np.sin(np.deg2rad(angle))
        # Inverse mapping: where each output pixel comes from.
        sy = c * (yy - cy) - s * (xx - cx) + cy
        sx = s * (yy - cy) + c * (xx - cx) + cx
        y0, x0 = np.floor(sy).astype(int), np.floor(sx).astype(int)
        fy, fx = sy - y0, sx - x0
        stack = images[same].astype(np.float64)
        total = np.zeros_like(stack)
        for dy, dx, weight in ((0, 0, (1 - fy) * (1 - fx)), (0, 1, (1 - fy) * fx), (1, 0, fy * (1 - fx)), (1, 1, fy * fx)):
            yi, xi = y0 + dy, x0 + dx
            inside = (yi >= 0) & (yi < h) & (xi >= 0) & (xi < w)
            total[:, inside] += weight[inside] * stack[:, yi[inside], xi[inside]]
        out[same] = np.clip(np.rint(total), 0, 255).astype(np.uint8)
    return out


def augment_rotations(df: DataFrame, copies: int, max_angle: int, seed: int, side: int = 28) -> DataFrame:
    """``copies`` rotated copies per input row (the original is not kept).
    The angle of copy c is ``(md5 prefix of 'seed:id:c') mod (2 max + 1) -
    max`` whole degrees, so it is the same on every run. Rows multiply in
    Spark (``explode``); the pixel work runs per Arrow batch in NumPy."""
    rows = df.select("image_id", "label", "pixels", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    key = F.concat(F.lit(f"{seed}:"), F.col("image_id").cast("string"), F.lit(":"), F.col("copy").cast("string"))
    rows = rows.withColumn("angle", (F.pmod(hex_prefix_uint(key), F.lit(2 * max_angle + 1)) - max_angle).cast("int"))

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pdf[["image_id", "copy", "angle", "label", "pixels"]]
                continue
            stack = np.stack([np.frombuffer(p, dtype=np.uint8).reshape(side, side) for p in pdf["pixels"]])
            turned = rotate_batch(stack, pdf["angle"].to_numpy())
            pdf = pdf.assign(pixels=[t.tobytes() for t in turned])
            yield pdf[["image_id", "copy", "angle", "label", "pixels"]]

    return rows.mapInPandas(rotate, "image_id bigint, copy int, angle int, label int, pixels binary")
