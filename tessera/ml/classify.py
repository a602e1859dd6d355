"""Digit classifiers: a binarised random forest tuned by cross-validation,
naive Bayes behind a formula, persistence round trips and exact metrics."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Binarizer, RFormula
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest_tuner(num_trees: int, depths: list[int], folds: int, seed: int, threshold: float) -> CrossValidator:
    """Binarizer + random forest, tuned over ``maxDepth`` by k-fold
    cross-validation on weighted F1 (the evaluator's default metric)."""
    binarizer = Binarizer(threshold=threshold, inputCol="pixels", outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, seed=seed, labelCol="label", featuresCol="features")
    grid = ParamGridBuilder().addGrid(forest.maxDepth, depths).build()
    return CrossValidator(
        estimator=Pipeline(stages=[binarizer, forest]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1"),
        numFolds=folds,
        seed=seed,
    )


def tune_and_persist(train: DataFrame, tuner: CrossValidator, root: str) -> dict:
    """Save the unfitted tuner under ``root``, fit the tuner reloaded from
    there, and save and reload the fitted tuner and its best model."""
    tuner.write().overwrite().save(f"{root}/tuner")
    fitted = CrossValidator.load(f"{root}/tuner").fit(train)
    fitted.write().overwrite().save(f"{root}/tuned")
    fitted.bestModel.write().overwrite().save(f"{root}/best")
    return {
        "fitted": fitted,
        "best": fitted.bestModel,
        "reloaded": PipelineModel.load(f"{root}/best"),
        "reloaded_tuner": CrossValidatorModel.load(f"{root}/tuned"),
    }


def depth_metrics(fitted: CrossValidatorModel) -> list[tuple[int, float, bool]]:
    """(maxDepth, mean F1 over folds, chosen) per grid point."""
    maps = fitted.getEstimatorParamMaps()
    metrics = list(fitted.avgMetrics)
    best_i = max(range(len(metrics)), key=lambda i: metrics[i])
    out = []
    for i, pm in enumerate(maps):
        depth = [v for p, v in pm.items() if p.name == "maxDepth"][0]
        out.append((int(depth), float(metrics[i]), i == best_i))
    return out


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Weighted F1 over the label classes present, computed exactly with two
    small aggregations (per class, then weighted sum)."""
    lab = F.col(label).cast("double")
    prd = F.col(prediction).cast("double")
    labelled = pred.groupBy(lab.alias("c")).agg(F.count(F.lit(1)).alias("n_label"))
    predicted = pred.groupBy(prd.alias("c")).agg(F.count(F.lit(1)).alias("n_pred"))
    correct = pred.where(lab == prd).groupBy(lab.alias("c")).agg(F.count(F.lit(1)).alias("tp"))
    per = labelled.join(predicted, "c", "left").join(correct, "c", "left").fillna(0, ["n_pred", "tp"])
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.col("tp") / F.col("n_label")
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return per.agg((F.sum(f1 * F.col("n_label")) / F.sum("n_label")).alias("weighted_f1"))


def top_feature(model: RandomForestClassificationModel) -> tuple[int, float]:
    """Index and value of the largest feature importance."""
    imp = model.featureImportances.toArray()
    i = int(imp.argmax())
    return i, float(imp[i])


def naive_bayes_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Formula ``label ~ pixels`` and multinomial naive Bayes as one unit."""
    formula = RFormula(formula="label ~ pixels", featuresCol="features", labelCol="target")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="target")
    return Pipeline(stages=[formula, nb])
