"""Interest rates estimated from a loan's traits, to fill missing rates and to
spot loans priced unlike their peers."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.elastic import elastic_net, product_sums
from tessera.plans.loans import with_int_rate_num
from tessera.session import work_path
from tessera.sources.files import read_table

NUMBERS = ["loan_amnt", "dti", "annual_inc"]
TEXTS = ["grade", "term", "emp_length", "purpose", "issue_d"]
PENALTY, MIX = 0.1, 0.8
WEIGHTS = "source string, value string, fill double, weight double"


def fit_rates(rows: DataFrame, target: str = "rate", penalty: float = PENALTY, mix: float = MIX) -> DataFrame:
    """The weight of each trait of ``rows`` in an elastic-net fit of ``target``, as a table.

    A number is one trait, and where it is NULL its mean (``fill``) stands in. Each
    distinct text of a column is one trait (``value``), 1 for the rows with it. The row
    without a ``source`` has the intercept, which is NULL if no row has a target."""
    known = rows.agg(*(F.avg(c).alias(c) for c in NUMBERS), *(F.sort_array(F.collect_set(c)).alias(c) for c in TEXTS)).first()
    traits = [(c, None, known[c] or 0.0) for c in NUMBERS] + [(c, text, None) for c in TEXTS for text in known[c]]
    values = [
        F.coalesce(F.col(c).cast("double"), F.lit(fill)) if text is None else F.col(c).eqNullSafe(text).cast("double")
        for c, text, fill in traits
    ]
    sums = product_sums(rows.select(target, F.array(*values).alias("traits")), "traits", target)
    b, weights = elastic_net(sums[0], penalty, mix) if sums else (None, [0.0] * len(traits))
    table = [(None, None, None, b), *((*trait, float(w)) for trait, w in zip(traits, weights))]
    return rows.sparkSession.createDataFrame(table, WEIGHTS).coalesce(1)


def estimated_rate(weights: DataFrame) -> Column:
    """The estimate by a table of ``fit_rates``, which has one row for each trait."""
    found = sorted(weights.collect(), key=lambda r: r.source or "")
    total = F.lit(next(r.weight for r in found if r.source is None)).cast("double")
    for source, rows in groupby((r for r in found if r.source), key=lambda r: r.source):
        rows = list(rows)
        if rows[0].value is None:
            total += F.coalesce(F.col(source).cast("double"), F.lit(rows[0].fill)) * F.lit(rows[0].weight)
        else:
            by_text = F.create_map(*(F.lit(x) for r in rows for x in (r.value, r.weight)))
            total += F.coalesce(F.element_at(by_text, F.col(source)), F.lit(0.0))
    return total


def loan_rate_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Every loan's rate beside the one that loans with its traits have. The weights
    are saved as a table and read back to score the loans."""
    rows = with_int_rate_num(read_table(spark, root, "loans", ["loan_id", "int_rate", *NUMBERS, *TEXTS])).dropDuplicates(["loan_id"])
    path = work_path(spark, "loan-rates")
    rows.withColumnRenamed("int_rate_num", "rate").write.parquet(f"{path}/loans")
    rows = spark.read.parquet(f"{path}/loans")
    fit_rates(rows).write.parquet(f"{path}/weights")
    return rows.select("loan_id", "rate", estimated_rate(spark.read.parquet(f"{path}/weights")).alias("estimate"))
