"""Loan jobs: state reports, totals, a repeatable sample split, a versioned
loans table kept current by correction batches, the loans-per-state change
timeline, descriptive statistics, and regressions per data version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import keyed_uniform
from tessera.operators.stats import approx_quantiles, categorical_stats, scale_stats, univariate_profile
from tessera.session import input_state, work_path
from tessera.sources.files import read_table
from tessera.tables.changelog import ChangeLogTable
from tessera.tables.corrections import SchemaMismatch, delete_where, merge_upsert, update_where
from tessera.tables.versioned import VersionedTable

LOAN_COLUMNS = [
    "loan_id", "member_id", "issue_d", "addr_state", "zip_code", "loan_status", "loan_amnt",
    "funded_amnt", "term", "int_rate", "grade", "emp_length", "annual_inc", "purpose", "title", "dti",
]
# Columns a correction batch sets on the loans it names.
CORRECTED_COLUMNS = ["addr_state", "loan_status", "loan_amnt", "int_rate"]
SCALE_COLUMNS = ["loan_amnt", "annual_inc", "dti", "int_rate_num"]
CATEGORICAL_COLUMNS = ["grade", "term", "loan_status", "purpose"]
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
SPLIT_SEED = 123
SAMPLE_SHARE = 0.01


def loans(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "loans", columns or LOAN_COLUMNS)


def with_int_rate_num(df: DataFrame) -> DataFrame:
    """``int_rate`` text such as ``' 13.56%'`` as a number: spaces and one
    trailing ``%`` removed; NULL when not numeric."""
    t = F.regexp_replace(F.col("int_rate"), " ", "")
    t = F.regexp_replace(t, "%$", "")
    return df.withColumn("int_rate_num", t.try_cast("double"))


# ---------------------------------------------------------------- reports

def state_counts(df: DataFrame) -> DataFrame:
    """Rows and loan amount per ``addr_state`` as written (NULL its own group)."""
    return df.groupBy("addr_state").agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("amount"))


def loans_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Loans and total amount per state code."""
    return state_counts(loans(spark, root, ["addr_state", "loan_amnt"]))


def loan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct loans, amount sum and maxima in one aggregation."""
    return loans(spark, root, ["loan_id", "loan_amnt", "annual_inc"]).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("loan_id").alias("distinct_loans"),
        F.sum("loan_amnt").alias("amount_sum"),
        F.max("loan_amnt").alias("max_amount"),
        F.max("annual_inc").alias("max_income"),
    )


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_census", ["state", "population"])


def loans_census_join(spark: SparkSession, root: str) -> DataFrame:
    """Loans per state beside population; states the census lacks keep NULL."""
    c = census(spark, root)
    s = loans_by_state(spark, root)
    return s.join(c, s["addr_state"] == c["state"], "left").select("addr_state", "loans", "population")


def loan_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``[loan_amnt, annual_inc, dti]`` per loan with all three present."""
    df = loans(spark, root, ["loan_id", "loan_amnt", "annual_inc", "dti"])
    ok = F.col("loan_amnt").isNotNull() & F.col("annual_inc").isNotNull() & F.col("dti").isNotNull()
    return df.where(ok).select("loan_id", F.array("loan_amnt", "annual_inc", "dti").alias("features"))


def sample_split(df: DataFrame, key: str, seed: int, share: float) -> DataFrame:
    """``side`` = 'sample' for a keyed draw below ``share``, else 'rest'. The
    draw depends only on (seed, key), so rows with one key share a side and
    the split is the same under any partitioning."""
    return df.withColumn("side", F.when(keyed_uniform(seed, key) < share, "sample").otherwise("rest"))


def loan_sample_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 1% / 99% split of loans."""
    return sample_split(loans(spark, root, ["loan_id"]), "loan_id", SPLIT_SEED, SAMPLE_SHARE)


def corrections_beside_loans(updates: DataFrame, loan_rows: DataFrame) -> DataFrame:
    """Every correction beside the loan rows it names: old and new values. Tables
    written by ``write_bucketed`` on ``loan_id`` are joined without a shuffle."""
    return updates.alias("u").join(loan_rows.alias("l"), F.col("u.loan_id") == F.col("l.loan_id")).select(
        F.col("u.update_id").alias("update_id"), F.col("u.loan_id").alias("loan_id"),
        F.col("u.batch_no").alias("batch_no"), F.col("u.op").alias("op"),
        F.col("l.loan_status").alias("old_status"), F.col("u.loan_status").alias("new_status"),
        F.col("l.loan_amnt").alias("old_amnt"), F.col("u.loan_amnt").alias("new_amnt"),
    )


def loan_update_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every correction beside the loan rows it names: old and new values."""
    u = read_table(spark, root, "loan_updates", ["update_id", "loan_id", "batch_no", "op", "loan_status", "loan_amnt"])
    return corrections_beside_loans(u, loans(spark, root, ["loan_id", "loan_status", "loan_amnt"]))


# ---------------------------------------------------------------- statistics

def loan_scale_stats(spark: SparkSession, root: str) -> DataFrame:
    """Moments, spreads, shape, median and interquartile mean per numeric column."""
    df = with_int_rate_num(loans(spark, root, ["loan_amnt", "annual_inc", "dti", "int_rate"]))
    return scale_stats(df, SCALE_COLUMNS)


def loan_categorical_stats(spark: SparkSession, root: str) -> DataFrame:
    """Category counts and modes per categorical column."""
    return categorical_stats(loans(spark, root, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)


def loan_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile driven by a kind per column (1 scale, 2 categorical)."""
    df = with_int_rate_num(loans(spark, root, ["loan_amnt", "annual_inc", "dti", "int_rate"] + CATEGORICAL_COLUMNS))
    kinds = {**{c: 1 for c in SCALE_COLUMNS}, **{c: 2 for c in CATEGORICAL_COLUMNS}}
    return univariate_profile(df, kinds)


def approx_loan_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quantiles of the numeric columns."""
    df = with_int_rate_num(loans(spark, root, ["loan_amnt", "annual_inc", "dti", "int_rate"]))
    return approx_quantiles(df, SCALE_COLUMNS, QUANTILES)


# ---------------------------------------------------------------- versioned loan table

def latest_per_key(updates: DataFrame, key: str = "loan_id") -> DataFrame:
    """One row per key: the latest ``changed_at``, ties to the larger ``update_id``."""
    cols = [c for c in updates.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct("changed_at", "update_id"))
    return updates.groupBy(key).agg(best.alias("_u")).select(key, "_u.*")


def apply_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one correction batch (upserts and deletes) to the loan table."""
    return merge_upsert(table, latest_per_key(batch), "loan_id", CORRECTED_COLUMNS, op="op")


def base_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans with exact repeats collapsed: one row per ``loan_id``."""
    return loans(spark, root).dropDuplicates(["loan_id"])


def maintain_loan_table(spark: SparkSession, root: str, table_root: str, upto_batch: int | None = None) -> ChangeLogTable:
    """Keep a versioned loan table current: version 0 from ``loans``, then
    version b for each correction batch b in ascending order.

    The table is kept merge-on-read: committing a batch writes only the
    batch (reduced to the latest row per loan), and a read resolves the
    batches up to the requested version against the full copy in one join.
    Committed versions are skipped, so a rerun after a stop resumes at the
    first uncommitted batch and rerunning a committed batch changes nothing.
    Each version's time is the latest ``changed_at`` of its batch.
    """
    t = ChangeLogTable(spark, table_root, "loan_id", CORRECTED_COLUMNS)
    updates = read_table(spark, root, "loan_updates")
    if not t.exists():
        t.create(base_loans(spark, root), source_rows=loans(spark, root, ["loan_id"]).count())
    # Batch numbers and sizes are metadata-sized (one row per batch).
    batches = updates.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("changed_at").alias("t")
    ).orderBy("batch_no").collect()
    new = [b for b in batches if b.batch_no > t.latest_version() and (upto_batch is None or b.batch_no <= upto_batch)]
    if new:
        # Written once by batch, so that each commit reads only its own rows.
        path = work_path(spark, "loan-corrections")
        wanted = updates.where(F.col("batch_no").between(new[0].batch_no, new[-1].batch_no))
        wanted.write.partitionBy("batch_no").parquet(path)
        updates = spark.read.schema(updates.schema).parquet(path)
    for b in new:
        t.add_batch(b.batch_no, updates.where(F.col("batch_no") == b.batch_no), source_rows=b.n, valid_from=b.t)
    return t


# The maintained loan table per (application, input folder): the history,
# detail and time-travel reports of one session read the same table.
_LOAN_TABLES: dict = {}


def _loan_table(spark: SparkSession, root: str) -> ChangeLogTable:
    key = input_state(spark, root, "loans", "loan_updates")
    if key not in _LOAN_TABLES:
        _LOAN_TABLES[key] = maintain_loan_table(spark, root, work_path(spark, "loan-table"))
    return _LOAN_TABLES[key]


def loan_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the corrected loan table."""
    return _loan_table(spark, root).read()


def loan_merge_batch(spark: SparkSession, root: str) -> DataFrame:
    """Version 0 with only correction batch 1 merged in."""
    updates = read_table(spark, root, "loan_updates")
    return apply_batch(base_loans(spark, root), updates.where(F.col("batch_no") == 1))


def table_read_version(spark: SparkSession, root: str, version: int = 5) -> DataFrame:
    """The loan table as of version 5 (time travel by number): the newest
    version numbered at most 5."""
    return _loan_table(spark, root).read(version)


def table_read_as_of(spark: SparkSession, root: str, ts: datetime = datetime(2018, 3, 1)) -> DataFrame:
    """The loan table as it stood at 2018-03-01 00:00 UTC."""
    t = _loan_table(spark, root)
    return t.read(t.version_at(ts))


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the loan table with its operation and row counts."""
    return _loan_table(spark, root).history().select(
        "version", "operation", "source_rows", "rows_after", "written_at"
    )


def table_detail(spark: SparkSession, root: str) -> DataFrame:
    """Version, columns, rows, files and bytes of the newest loan table."""
    return _loan_table(spark, root).detail()


def change_log(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each loan that a correction batch really changed, with its
    corrected columns before and after.

    A loan's states are its row in ``base`` and its latest correction in each
    batch, so a loan has at most one row more than there are batches, and loans
    without a correction take no part."""
    state = F.struct(*CORRECTED_COLUMNS)
    latest = updates.groupBy("loan_id", F.col("batch_no").alias("version")).agg(
        F.max_by(F.struct("op", state.alias("state")), F.struct("changed_at", "update_id")).alias("u")
    )
    after = latest.select("loan_id", "version", F.when(F.col("u.op") != "delete", F.col("u.state")).alias("new"))
    before = base.join(updates.select("loan_id").distinct(), "loan_id", "left_semi").select("loan_id", F.lit(0).alias("version"), state.alias("new"))
    old = F.lag("new").over(Window.partitionBy("loan_id").orderBy("version"))
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "insert")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "delete")
        .when(~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    return before.unionByName(after).withColumn("old", old).where("version > 0").withColumn("change", change).where("change IS NOT NULL").select(
        "version", "loan_id", "change", *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in CORRECTED_COLUMNS for side in ("old", "new"))
    )


def loan_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What each version of the loan table changed, loan by loan."""
    return change_log(base_loans(spark, root), read_table(spark, root, "loan_updates"))


BAD_STATUSES = ["Charged Off", "Default"]


def default_vintages(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Per table version and issue month: loans with a known status, and the share
    of them that went bad.

    Version 0 is counted once. Each correction then takes its loan out of the group
    it was in and puts it into the new one, and running totals of these changes give
    every version, so the cost doesn't grow with versions times loans. A loan that
    was deleted before, or that only a correction knows, has no issue month."""
    updates = updates.where("batch_no > 0")
    latest = updates.groupBy("loan_id", F.col("batch_no").alias("version")).agg(
        F.max_by(F.struct("op", "loan_status"), F.struct("changed_at", "update_id")).alias("u")
    )
    corrected = base.join(updates.select("loan_id").distinct(), "loan_id", "left_semi")
    rows = corrected.select("loan_id", F.lit(0).alias("version"), F.lit("upsert").alias("op"), "loan_status", "issue_d").unionByName(
        latest.select("loan_id", "version", "u.op", "u.loan_status"), allowMissingColumns=True
    )
    by_version = Window.partitionBy("loan_id").orderBy("version")
    deleted = F.max(F.col("op") == "delete").over(by_version.rowsBetween(Window.unboundedPreceding, -1))
    month = F.when(~F.coalesce(deleted, F.lit(False)), F.first("issue_d").over(by_version))
    state = F.when(F.col("op") != "delete", F.struct(month.alias("issue_d"), "loan_status"))
    states = rows.select("loan_id", "version", state.alias("new")).withColumn("old", F.lag("new").over(by_version)).where("version > 0")

    sides = F.array(F.struct(F.lit(1).alias("n"), F.col("new").alias("s")), F.struct(F.lit(-1).alias("n"), F.col("old").alias("s")))
    changes = states.select("version", F.inline(sides)).where("s IS NOT NULL").select("version", "n", "s.*")
    start = base.select(F.lit(0).alias("version"), F.lit(1).alias("n"), "issue_d", "loan_status")
    known, bad = F.col("loan_status").isNotNull(), F.col("loan_status").isin(BAD_STATUSES)
    counts = start.unionByName(changes).groupBy("issue_d", "version").agg(
        F.sum("n").alias("held"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("loans"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad")
    )
    # Months that a version leaves alone have a row for it too. There is one number for each batch.
    versions = [0, *(r.batch_no for r in updates.select("batch_no").distinct().collect())]
    unchanged = counts.select("issue_d").distinct().select(
        "issue_d", F.explode(F.array(*map(F.lit, versions))).alias("version"), *(F.lit(0).cast("bigint").alias(c) for c in ("held", "loans", "bad"))
    )
    so_far = Window.partitionBy("issue_d").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.unionByName(unchanged).groupBy("issue_d", "version").agg(*(F.sum(c).alias(c) for c in ("held", "loans", "bad")))
    return totals.select(F.col("version").cast("int"), "issue_d", *(F.sum(c).over(so_far).alias(c) for c in ("held", "loans", "bad"))).where(
        "held > 0"
    ).select("version", "issue_d", "loans", "bad", F.try_divide("bad", "loans").alias("share"))


def loan_default_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Share of bad loans per issue month at every version of the loan table."""
    base = loans(spark, root, ["loan_id", "issue_d", "loan_status"]).dropDuplicates(["loan_id"])
    return default_vintages(base, read_table(spark, root, "loan_updates", ["update_id", "loan_id", "batch_no", "changed_at", "op", "loan_status"]))


def loans_delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Delete charged-off loans as a new version of the loan table."""
    t = VersionedTable(spark, work_path(spark, "loans"))
    t.create(loans(spark, root))
    t.overwrite(delete_where(t.read(0), F.col("loan_status") == "Charged Off"), "delete")
    return t.read()


def clean_states(df: DataFrame) -> DataFrame:
    """Trim and upper-case ``addr_state`` where it is not already clean."""
    s = F.col("addr_state")
    return update_where(df, s.isNotNull() & (s != F.upper(F.trim(s))), {"addr_state": F.upper(F.trim(s))})


def loans_update_where(spark: SparkSession, root: str) -> DataFrame:
    """Clean state codes in place as a new version of the loan table."""
    t = VersionedTable(spark, work_path(spark, "loans"))
    t.create(loans(spark, root))
    t.overwrite(clean_states(t.read(0)), "update")
    return t.read()


# ---------------------------------------------------------------- state-count timeline

STATE_SCHEMA = T.StructType([T.StructField("addr_state", T.StringType()), T.StructField("count", T.LongType())])
APPEND_COUNT = 450
UPDATE_COUNT = 2700
MERGE_COUNTS = (10, 2500, None)
EVOLVE_SEED = 10


def state_table_v0(spark: SparkSession, root: str) -> DataFrame:
    return loans_by_state(spark, root).select("addr_state", F.col("loans").cast("bigint").alias("count"))


def top_states(v0: DataFrame, k: int = 4) -> list[str]:
    """The k non-NULL states with the most rows (ties to the smaller code)."""
    rows = v0.where(F.col("addr_state").isNotNull()).orderBy(F.desc("count"), "addr_state").limit(k).collect()
    return [r.addr_state for r in rows]


def build_state_timeline(spark: SparkSession, root: str, table_root: str) -> VersionedTable:
    """Create, six appends, a delete, an update and a merge on a
    loans-per-state table, one version each (versions 0-9)."""
    t = VersionedTable(spark, table_root)
    v0 = state_table_v0(spark, root)
    t.create(v0)
    a, b, c, d = (top_states(v0) + [None] * 4)[:4]
    for _ in range(6):
        t.append(spark.createDataFrame([(a, APPEND_COUNT)], STATE_SCHEMA))
    t.overwrite(delete_where(t.read(), F.col("addr_state") == F.lit(a)), "delete")
    t.overwrite(
        update_where(t.read(), F.col("addr_state") == F.lit(b), {"count": F.lit(UPDATE_COUNT).cast("bigint")}),
        "update",
    )
    src = spark.createDataFrame(list(zip([a, c, d], MERGE_COUNTS)), STATE_SCHEMA)
    t.overwrite(merge_upsert(t.read(), src, "addr_state", ["count"]), "merge")
    return t


def loan_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per version of the state-count table."""
    t = build_state_timeline(spark, root, work_path(spark, "state-counts"))
    parts = []
    for r in t.history().collect():
        parts.append(t.read(r.version).agg(
            F.lit(r.version).cast("int").alias("version"),
            F.lit(r.operation).alias("operation"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("count").cast("bigint").alias("total_count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scaled_rows(v0: DataFrame, seed: int = EVOLVE_SEED) -> DataFrame:
    """New rows with an ``amount`` column from a keyed draw u per state:
    count -> floor(u * count), amount = u * 10000 * count."""
    u = keyed_uniform(seed, F.coalesce(F.col("addr_state"), F.lit("")))
    return v0.select(
        "addr_state",
        F.floor(u * F.col("count")).cast("bigint").alias("count"),
        (u * 10000 * F.col("count")).alias("amount"),
    )


def state_counts_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """An append with an extra column is rejected; the table is unchanged."""
    t = VersionedTable(spark, work_path(spark, "state-counts"))
    v0 = state_table_v0(spark, root)
    t.create(v0)
    try:
        t.append(scaled_rows(v0))
    except SchemaMismatch:
        pass
    else:
        raise RuntimeError("append with an extra column was accepted")
    return t.read()


def state_counts_evolve_schema(spark: SparkSession, root: str) -> DataFrame:
    """Append rows with a new ``amount`` column by widening the schema."""
    t = VersionedTable(spark, work_path(spark, "state-counts"))
    v0 = state_table_v0(spark, root)
    t.create(v0)
    t.append(scaled_rows(v0), merge_schema=True)
    return t.read()


# ---------------------------------------------------------------- regressions per data version

FIT_VERSIONS = [0, 6, 9]
RIDGE_ALPHA = 1.0


def fit_rows(t: VersionedTable, version: int, census_df: DataFrame) -> DataFrame:
    """Rows of one version with a count, beside their state's population
    (rows without a population dropped)."""
    c = census_df.where(F.col("population").isNotNull())
    v = t.read(version).where(F.col("count").isNotNull())
    return v.join(c, v["addr_state"] == c["state"]).select(
        "addr_state", F.col("count").alias("label"), F.col("population").cast("double").alias("population")
    )


def ols_fit(rows: DataFrame):
    """Least-squares line label ~ population: MLlib model and the rmse on
    the same rows; None when fewer than two rows or no spread."""
    from pyspark.ml.feature import VectorAssembler

    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.var_pop("population").alias("v")).collect()[0]
    if stats.n < 2 or not stats.v:
        return None, stats.n, None
    data = VectorAssembler(inputCols=["population"], outputCol="features").transform(
        rows.withColumn("label", F.col("label").cast("double"))
    )
    from tessera.ml.regression import fit_ols

    model = fit_ols(data)
    scored = model.transform(data)
    rmse = scored.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("r")).collect()[0].r
    return model, stats.n, rmse


def _timeline(spark: SparkSession, root: str) -> VersionedTable:
    return build_state_timeline(spark, root, work_path(spark, "state-counts"))


def regression_by_version(spark: SparkSession, root: str, t: VersionedTable, versions=FIT_VERSIONS):
    """Fit per version; returns rows (version, n, intercept, slope, rmse)
    and the fitted models."""
    c = census(spark, root)
    out, models = [], {}
    for v in versions:
        model, n, rmse = ols_fit(fit_rows(t, v, c))
        models[v] = model
        out.append((v, n, model.intercept if model else None, float(model.coefficients[0]) if model else None, rmse))
    return out, models


def loan_regression_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Loans-per-state against population on versions 0, 6 and 9."""
    rows, _ = regression_by_version(spark, root, _timeline(spark, root))
    return spark.createDataFrame(rows, "version int, n_rows bigint, intercept double, slope double, rmse double")


def loan_ridge_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Ridge fit (penalty 1.0 on the slope only) on version 0, scored on
    version 0 ('train') and version 9 ('test') with residuals and R^2."""
    from tessera.ml.regression import gram_sums, predict_linear, ridge_from_sums

    t = _timeline(spark, root)
    c = census(spark, root)
    train = fit_rows(t, 0, c)
    fit = ridge_from_sums(gram_sums(train, [F.col("population")], F.col("label").cast("double")), RIDGE_ALPHA)
    b, w = fit if fit else (None, [None])
    parts = []
    for name, version in (("train", 0), ("test", 9)):
        rows = fit_rows(t, version, c)
        pred = predict_linear(rows, [F.col("population")], b, w) if fit else F.lit(None).cast("double")
        scored = rows.select(F.lit(name).alias("set"), "addr_state", F.col("label").cast("bigint").alias("label"),
                             pred.alias("prediction"))
        scored = scored.withColumn("residual", F.col("label") - F.col("prediction"))
        # R^2 of the set from one aggregation: SS_res and SS_tot via sums.
        s = scored.agg(
            F.sum(F.col("residual") ** 2).alias("ss_res"),
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("sy"), F.sum(F.col("label").cast("double") ** 2).alias("syy"),
        ).collect()[0]
        ss_tot = (s.syy - s.sy * s.sy / s.n) if s.n else None
        r2v = (1 - s.ss_res / ss_tot) if (ss_tot and s.ss_res is not None) else None
        parts.append(scored.withColumn("r2", F.lit(r2v).cast("double")))
    return parts[0].unionByName(parts[1])


def loan_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One tracked run per data version: rmse, saved model and residual
    table; the best run (lowest rmse, ties to the lower version) marked."""
    import uuid

    from pyspark.ml.feature import VectorAssembler

    t = _timeline(spark, root)
    runs_root = work_path(spark, "runs")
    rows, models = regression_by_version(spark, root, t)
    c = census(spark, root)
    records = []
    for version, n, _, _, rmse in rows:
        run_id = uuid.uuid4().hex
        model = models[version]
        if model is not None:
            model.write().overwrite().save(f"{runs_root}/models/{run_id}")
            data = VectorAssembler(inputCols=["population"], outputCol="features").transform(
                fit_rows(t, version, c).withColumn("label", F.col("label").cast("double"))
            )
            model.transform(data).select(
                F.lit(run_id).alias("run_id"), "addr_state", "label", "prediction",
                (F.col("label") - F.col("prediction")).alias("residual"),
            ).write.mode("overwrite").parquet(f"{runs_root}/residuals/run_id={run_id}")
        records.append((run_id, version, rmse))
    ranked = sorted([r for r in records if r[2] is not None], key=lambda r: (r[2], r[1]))
    best = ranked[0][0] if ranked else None
    runs = spark.createDataFrame(
        [(r[0], r[1], r[2], r[0] == best) for r in records], "run_id string, data_version int, rmse double, is_best boolean"
    )
    runs.write.mode("overwrite").parquet(f"{runs_root}/runs")
    return spark.read.parquet(f"{runs_root}/runs")


# ---------------------------------------------------------------- credit outcome report

BAD_STATUSES = ["Charged Off", "Default"]


def grade_outcomes(df: DataFrame) -> DataFrame:
    """Per grade: loans, loans with a known status, and the share of those
    charged off or in default (NULL when no status is known)."""
    known = F.col("loan_status").isNotNull()
    bad = F.col("loan_status").isin(*BAD_STATUSES)
    return df.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(known).alias("known_status"),
        (F.count_if(bad) / F.nullif(F.count_if(known), F.lit(0))).alias("bad_share"),
    )


def loan_outcomes_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Charged-off or default share per grade, over all loan rows."""
    return grade_outcomes(loans(spark, root, ["grade", "loan_status"]))
