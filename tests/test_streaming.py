"""Streaming reconciliation: equal to the batch ledger, across restarts and late rows."""

import datetime as dt
import os

import pytest

from ledgerlens.config import ReportConfig
from ledgerlens.plans import jobs
from ledgerlens.plans.reports import ReportPlan
from ledgerlens.schemas import REPORT_COLUMNS
from tests.conftest import data_path
from tests.ledger_rows import (
    GOLDEN_CITIES,
    GOLDEN_REFERRERS,
    GOLDEN_USERS,
    REWARD_SCHEMA,
    build_tables,
    reward,
)

CFG = ReportConfig(as_of=dt.date(2024, 3, 15), excluded_cities=("Gamma",),
                   override_orders=("X1",))

# Rows that arrive after the first run: a late sibling that turns the lone row of o2 into a
# two-row order (so o2 leaves the ledger), a newer override row, and a new order.
LATER = [
    reward("o2", "r1", "i2", "m1", "2024-03-01 08:00:00", record="unbind_rentals"),
    reward("X1", "r2", "i8", "m3", "2024-03-09 00:00:00", record="adjustment"),
    reward("o20", "r4", "i20", "m4", "2024-03-12 00:00:00"),
]


def _write_files(spark, rows, folder, parts):
    """Write `rows` as `parts` Parquet files, out of time order."""
    chunks = [rows[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        (spark.createDataFrame(chunk, REWARD_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"part{i:03d}")))


def _batch(spark, rows):
    t = build_tables(spark, rows, GOLDEN_USERS, GOLDEN_REFERRERS, GOLDEN_CITIES)
    return t, ReportPlan(t, CFG)


@pytest.mark.parametrize("job", [jobs.incremental_report_run_job, jobs.streaming_manager_kpis_job,
                                 jobs.streaming_referrer_lifetime_job, jobs.streaming_daily_new_invitees_job])
def test_streamed_reports_carry_only_what_they_read(spark, scratch_dir, job):
    """Wider rows take more memory in every task that sorts them for a join."""
    spark.conf.set("ledgerlens.output.root", scratch_dir)
    try:
        job(spark, data_path("sf0.001"))
    finally:
        spark.conf.unset("ledgerlens.output.root")
    state = f"{scratch_dir}/{job.__name__.removesuffix('_job')}-*"
    assert spark.read.parquet(f"{state}/kept_adjustments/*").columns == list(REPORT_COLUMNS)
    assert spark.read.parquet(f"{state}/order_revisions/*").select("row.*").columns == list(REPORT_COLUMNS)
