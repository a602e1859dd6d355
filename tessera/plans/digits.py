"""Digit-image jobs: image records, decoded tensors, binary features,
LibSVM export, and the pixel matrix with its cell-wise operators."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.images.pixels import binarize, one_hot, scaled_pixels, to_images, well_formed
from tessera.operators import matrix as mx
from tessera.operators.positions import key_positions
from tessera.session import work_path
from tessera.sources.files import read_libsvm, read_table, write_libsvm

PIXELS = 784
BINARY_THRESHOLD = 0.1
RANDOM_SEED = 7
RANDOM_COLS = 10
AXPY_A = 0.5
RELU_SHIFT = 0.5


def digits(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "digit_images", columns)


def usable(df: DataFrame) -> DataFrame:
    """Rows fit for learning: a label and exactly 784 pixel bytes."""
    return df.where(F.col("label").isNotNull() & (F.length("pixels") == PIXELS))


def tensors(df: DataFrame) -> DataFrame:
    """Scaled pixel arrays and one-hot labels for well-formed rows."""
    return df.where(well_formed()).select(
        "image_id", "split", scaled_pixels("pixels").alias("pixels"), one_hot("label").alias("one_hot")
    )


def digit_images_pack(spark: SparkSession, root: str) -> DataFrame:
    """One-channel image records beside their labels."""
    return to_images(digits(spark, root, ["image_id", "label", "height", "width", "pixels"]))


def digit_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pixel arrays and one-hot labels."""
    return tensors(digits(spark, root, ["image_id", "split", "label", "height", "width", "pixels"]))


def digit_binarize(spark: SparkSession, root: str) -> DataFrame:
    """Binary pixel features at threshold 0.1."""
    t = digit_tensors(spark, root)
    return t.select("image_id", binarize("pixels", BINARY_THRESHOLD).alias("features"))


def digit_libsvm_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write usable digits as LibSVM text and read them back as sparse
    vectors of 784 features; report label, indices and values."""
    rows = usable(digits(spark, root, ["label", "pixels"])).select(
        F.col("label").cast("double").alias("label"), scaled_pixels("pixels").alias("features")
    )
    path = write_libsvm(rows, work_path(spark, "digits-libsvm"))
    back = read_libsvm(spark, path, PIXELS)
    pairs = F.filter(
        F.transform(vector_to_array("features"), lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
        lambda p: p["v"] != 0,
    )
    return back.select(
        "label",
        F.transform(pairs, lambda p: p["i"]).alias("indices"),
        F.transform(pairs, lambda p: p["v"]).alias("values"),
    )


# ---------------------------------------------------------------- pixel matrix

def pixel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``(row_id, image_id, values)``: images with exactly 784 bytes in
    ``image_id`` order; ``row_id`` is the 0-based place in that order. Only
    ids are sorted and numbered; the pixels join them afterwards."""
    images = digits(spark, root, ["image_id", "pixels"]).where(F.length("pixels") == PIXELS)
    return images.join(key_positions(images, "image_id", "row_id"), "image_id").select(
        "row_id", "image_id", scaled_pixels("pixels").alias("values")
    )


def pixel_matrix_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the pixel matrix as CSV text with a shape side file and read it
    back, validating the shape."""
    path = mx.write_matrix_csv(pixel_matrix(spark, root).select("row_id", "values"), work_path(spark, "pixel-matrix"))
    return mx.read_matrix_csv(spark, path)


def matrix_write_cells(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero cells of the pixel matrix as ``i j value`` text (1-based),
    with a shape side file; the cells are read back from the text."""
    path = mx.write_cells(pixel_matrix(spark, root).select("row_id", "values"), work_path(spark, "pixel-cells"))
    return mx.read_cells(spark, path)


def random_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Seeded uniform matrix, one row per digit image, 10 columns."""
    n = digits(spark, root, ["image_id"]).count()
    return mx.random_matrix(spark, n, RANDOM_COLS, RANDOM_SEED)


def matrix_multiply(spark: SparkSession, root: str) -> DataFrame:
    """Pixel matrix times w, w[j] = (j + 1) / 784."""
    return mx.matmul_vector(pixel_matrix(spark, root), [(j + 1) / PIXELS for j in range(PIXELS)])


def matrix_row_sums(spark: SparkSession, root: str) -> DataFrame:
    """Row sums of the pixel matrix."""
    return mx.row_sums(pixel_matrix(spark, root))


def matrix_relu(spark: SparkSession, root: str) -> DataFrame:
    """Rectifier on the centred pixel matrix: max(x - 0.5, 0)."""
    return mx.relu(pixel_matrix(spark, root), RELU_SHIFT)


def matrix_count_equal(spark: SparkSession, root: str) -> DataFrame:
    """Cells where the rectifier output equals max(X - 0.5, 0) computed
    directly; every cell should agree."""
    direct = F.transform("values", lambda v: F.greatest(v - RELU_SHIFT, F.lit(0.0)))
    rows = pixel_matrix(spark, root).select(mx.relu_cells("values", RELU_SHIFT).alias("a"), direct.alias("b"))
    return mx.count_equal_cells(rows, "a", "b")


def matrix_axpy(spark: SparkSession, root: str) -> DataFrame:
    """0.5 * X + Y with Y the binary features of the same image."""
    rows = pixel_matrix(spark, root).withColumn("binary", binarize("values", BINARY_THRESHOLD))
    return mx.axpy(rows, AXPY_A, "values", "binary")


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count, declared width and ragged rows of the pixel data."""
    df = digits(spark, root, ["pixels", "height", "width"])
    n = F.length("pixels")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(PIXELS).alias("cols"),
        F.count_if(n != F.col("height") * F.col("width")).alias("ragged_rows"),
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
    )
