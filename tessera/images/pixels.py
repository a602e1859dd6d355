"""Pixel bytes to arrays and image records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Decoded pixels take eight times their bytes, so few images are decoded at a time.
SLICE_ROWS = 500


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def scaled_pixels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bytes to unsigned values divided by 255, decoded with NumPy (an array
    lambda over 784 elements would run interpreted, per row). The memory this
    takes depends on the slice, not on the rows of a batch."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), SLICE_ROWS):
            images = batch.slice(start, SLICE_ROWS)
            missing = images.is_null().to_numpy(zero_copy_only=False)
            sizes = pc.binary_length(images).fill_null(0)
            values = np.frombuffer(b"".join(images.drop_null().to_pylist()), np.uint8) / 255.0
            offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32(), mask=np.append(missing, False))
            yield pa.ListArray.from_arrays(offsets, pa.array(values))


def one_hot(label, classes: int = 10) -> Column:
    """Indicator array of length ``classes``; NULL for a NULL label."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(lab.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda i: (i == lab).cast("double")))


def binarize(values, threshold: float = 0.1) -> Column:
    """1.0 where a value is strictly above ``threshold``, else 0.0."""
    v = F.col(values) if isinstance(values, str) else values
    return F.transform(v, lambda x: F.when(x > threshold, 1.0).otherwise(0.0))


def well_formed(pixels: str = "pixels", height: str = "height", width: str = "width") -> Column:
    """Rows whose byte count equals height * width."""
    return F.length(F.col(pixels)) == F.col(height) * F.col(width)


def to_images(df: DataFrame, origin_prefix: str = "digit_images/") -> DataFrame:
    """One-channel image structs (the field layout of Spark's image source)
    beside the label, for well-formed labelled rows."""
    image = F.struct(
        F.concat(F.lit(origin_prefix), F.col("image_id").cast("string")).alias("origin"),
        F.col("height").cast("int").alias("height"),
        F.col("width").cast("int").alias("width"),
        F.lit(1).alias("nChannels"),
        F.lit(0).alias("mode"),
        F.col("pixels").alias("data"),
    )
    return df.where(well_formed() & F.col("label").isNotNull()).select("image_id", image.alias("image"), "label")
