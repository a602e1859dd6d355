"""Digit classification jobs: tune, persist, reload and score a binarised
random forest; metrics; naive Bayes; a factorization machine."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.images.pixels import scaled_pixels
from tessera.ml import classify as C
from tessera.ml import factorization
from tessera.plans.digits import BINARY_THRESHOLD, PIXELS, digits, usable
from tessera.session import input_state, work_path

NUM_TREES = 20
DEPTHS = [3, 5, 8]
FOLDS = 3
SEED = 42
FM_FACTORS = 8

# Fitted tuning results per (session, input folder): the reports below all
# read the same tuning run instead of repeating it.
_TUNED: dict = {}


def learning_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usable digits as ``(image_id, split, label double, pixels vector)``."""
    d = usable(digits(spark, root, ["image_id", "label", "split", "pixels"]))
    return d.select(
        "image_id", "split", F.col("label").cast("double").alias("label"),
        array_to_vector(scaled_pixels("pixels")).alias("pixels"),
    )


def tuned_forest(spark: SparkSession, root: str) -> dict:
    key = input_state(spark, root, "digit_images")
    if key not in _TUNED:
        rows = learning_rows(spark, root)
        train = rows.where(F.col("split") == "train").cache()
        tuner = C.forest_tuner(NUM_TREES, DEPTHS, FOLDS, SEED, BINARY_THRESHOLD)
        out = C.tune_and_persist(train, tuner, work_path(spark, "digit-forest"))
        train.unpersist()
        out["test"] = rows.where(F.col("split") == "test")
        _TUNED[key] = out
    return _TUNED[key]


def digit_forest_cv(spark: SparkSession, root: str) -> DataFrame:
    """Test digits scored by the reloaded best forest."""
    t = tuned_forest(spark, root)
    return t["reloaded"].transform(t["test"]).select(
        "image_id", F.col("label").cast("int").alias("label"), "prediction"
    )


def digit_cv_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-validated weighted F1 per forest depth."""
    rows = C.depth_metrics(tuned_forest(spark, root)["fitted"])
    return spark.createDataFrame(rows, "max_depth int, mean_f1 double, is_best boolean")


def digit_top_feature(spark: SparkSession, root: str) -> DataFrame:
    """Most important pixel of a 20-tree forest on binary features, read
    from the saved-and-reloaded model."""
    rows = learning_rows(spark, root).where(F.col("split") == "train")
    from pyspark.ml.feature import Binarizer

    data = Binarizer(threshold=BINARY_THRESHOLD, inputCol="pixels", outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=NUM_TREES, seed=SEED, labelCol="label").fit(data)
    path = work_path(spark, "digit-forest-model")
    model.write().overwrite().save(path)
    feature, importance = C.top_feature(RandomForestClassificationModel.load(path))
    return spark.createDataFrame([(feature, importance)], "feature int, importance double")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the best forest before saving and after reloading."""
    t = tuned_forest(spark, root)
    path = work_path(spark, "digit-best-model")
    t["best"].write().overwrite().save(path)
    t["best"].write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = t["best"].transform(t["test"]).select("image_id", F.col("prediction").alias("prediction_before"))
    after = loaded.transform(t["test"]).select("image_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "image_id")


def digit_f1_eval(spark: SparkSession, root: str) -> DataFrame:
    """Exact weighted F1 of the forest's test predictions."""
    return C.weighted_f1(digit_forest_cv(spark, root))


def digit_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share correct for both prediction columns, in one pass."""
    rt = model_roundtrip(spark, root).join(digit_forest_cv(spark, root).select("image_id", "label"), "image_id")
    n = F.count(F.lit(1))
    return rt.agg(
        n.alias("rows"),
        F.when(n > 0, F.count_if(F.col("prediction_before") == F.col("label")) / n).alias("acc_before"),
        F.when(n > 0, F.count_if(F.col("prediction_after") == F.col("label")) / n).alias("acc_after"),
    )


def digit_misclassified(spark: SparkSession, root: str) -> DataFrame:
    """Test digits whose predicted class differs from the label."""
    return digit_forest_cv(spark, root).where(F.col("prediction") != F.col("label"))


def digit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Formula + multinomial naive Bayes saved as one unit, reloaded and
    used to score the test digits."""
    rows = learning_rows(spark, root)
    model = C.naive_bayes_pipeline().fit(rows.where(F.col("split") == "train"))
    path = work_path(spark, "digit-naive-bayes")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(rows.where(F.col("split") == "test")).select(
        "image_id", F.col("label").cast("int").alias("label"), "prediction"
    )


def digit_fm_binary(spark: SparkSession, root: str) -> DataFrame:
    """Factorization machine separating digits 0-4 from 5-9. The training images are
    written first: each of the many steps then reads a plain table."""
    target = (F.col("label") < 5).cast("double").alias("target")
    rows = usable(digits(spark, root, ["image_id", "label", "split", "pixels"])).select("image_id", "split", "pixels", target)
    path = work_path(spark, "digit-halves")
    rows.where(F.col("split") == "train").select("pixels", "target").write.parquet(path)
    weights = factorization.fit(spark.read.schema("pixels binary, target double").parquet(path), PIXELS, FM_FACTORS, SEED)
    scored = rows.where(F.col("split") == "test").select("image_id", "target", factorization.probability(weights).alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
