"""Publishing reports under their report date.

Layout: `<root>/<report>/report_date=<yyyyMMdd>/`, Parquet or CSV. Writing a date replaces
that date's directory through Spark's overwrite save mode, also when the new report is
empty; other dates are not touched. Nothing else is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def report_path(root: str, report: str, report_date: str) -> str:
    return f"{root.rstrip('/')}/{report}/report_date={report_date}"


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    return w


def write_report(df: DataFrame, root: str, report: str, report_date: str,
                 fmt: str = "parquet") -> int:
    """Write one report for one date, replacing that date's output; returns its row count.

    The count is observed during the write, so the report is computed only once.
    """
    obs = Observation(f"{report}_{report_date}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    _writer(observed, fmt).mode("overwrite").save(report_path(root, report, report_date))
    return int(obs.get["rows"])


def write_report_dates(df: DataFrame, root: str, report: str, date_col: str = "report_date",
                       fmt: str = "parquet") -> None:
    """Write a report holding several dates in one job, one directory per date present.

    Only the dates present in `df` are replaced (dynamic partition overwrite); a caller that
    needs an empty date replaced writes it with `write_report`.
    """
    _writer(df, fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(date_col).save(f"{root.rstrip('/')}/{report}")


def read_report(spark, root: str, report: str, report_date: str | None = None,
                fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    base = f"{root.rstrip('/')}/{report}"
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if report_date is None:
        return reader.load(base)
    return reader.load(report_path(root, report, report_date))
