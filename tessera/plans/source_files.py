"""Raw source files, each in its own text format, loaded into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_csv, read_delimited, read_json, read_lines, write_parquet

LOANS_SCHEMA = (
    "loan_id bigint, member_id bigint, issue_d string, addr_state string, zip_code string, loan_status string, "
    "loan_amnt double, funded_amnt double, term string, int_rate string, grade string, emp_length string, "
    "annual_inc double, purpose string, title string, dti double"
)
COUNTRY_COLUMNS = ["country_name", "cca2", "cca3"]
ACTIONS_SCHEMA = "event_time timestamp, action string, source_file string"


def load_source_files(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Read ``folder/loans`` (CSV with a header), ``folder/country_codes`` (CSV
    without one), ``folder/device_actions`` (JSON lines) and
    ``folder/weblog_lines`` (plain text), and write each as a table below ``out``."""
    sources = {
        "loans": read_csv(spark, f"{folder}/loans", LOANS_SCHEMA),
        "country_codes": read_delimited(spark, f"{folder}/country_codes", COUNTRY_COLUMNS),
        "device_actions": read_json(spark, f"{folder}/device_actions", ACTIONS_SCHEMA),
        "weblog_lines": read_lines(spark, f"{folder}/weblog_lines").select("line"),
    }
    return {name: spark.read.schema(df.schema).parquet(write_parquet(df, f"{out}/{name}.parquet")) for name, df in sources.items()}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL fields and characters of text of each loaded table."""
    report = None
    for name, df in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        texts = [F.coalesce(F.sum(F.length(c)), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
        row = df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("bigint").alias("null_fields"), sum(texts, F.lit(0)).cast("bigint").alias("text_chars"))
        row = row.select(F.lit(name).alias("source"), "*")
        report = row if report is None else report.unionByName(row)
    return report
