"""Image work in slices: memory doesn't grow with the rows of a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.images.pixels import SLICE_ROWS, scaled_pixels
from tessera.operators.matrix import matrix_cells


def test_pixels_are_decoded_a_slice_at_a_time():
    images = [None if i % 7 == 0 else bytes((i + j) % 256 for j in range(i % 5)) for i in range(2 * SLICE_ROWS + 3)]
    parts = list(scaled_pixels.func(iter([pa.array(images, pa.binary()), pa.array([], pa.binary())])))
    assert max(map(len, parts)) == SLICE_ROWS
    got = [v for part in parts for v in part.to_pylist()]
    assert got == [None if b is None else [x / 255.0 for x in b] for b in images]


def test_cells_decode_each_image_once(spark):
    rows = spark.createDataFrame([(0, bytes([0, 255])), (1, b""), (2, None)], "row_id long, pixels binary")
    cells = matrix_cells(rows.select("row_id", scaled_pixels("pixels").alias("values")))
    assert [tuple(r) for r in cells.collect()] == [(1, 2, 1.0)]
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
