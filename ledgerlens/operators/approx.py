"""Approximate distinct counts for ledgers too large for exact counting.

`approx_count_distinct` keeps a fixed-size HyperLogLog++ sketch per group and merges
sketches across tasks, so it never shuffles the distinct values themselves and a hot group
costs no more than a cold one. The relative standard deviation is a parameter; the default
of 1% keeps estimates within a few percent of the exact value, and the sketch is exact-like
for small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import in_range
from ledgerlens.operators.metrics import drop_null_keys, is_acquisition

DEFAULT_RSD = 0.01


def approx_manager_new_invitees(scoped: DataFrame, cfg: ReportConfig,
                                rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct new invitees per manager this month to date."""
    rows = drop_null_keys(scoped.filter(is_acquisition(cfg)
                                        & in_range("ordered_at", cfg.month_start, cfg.today)),
                          ["manager_name"])
    return rows.groupBy("manager_name").agg(
        F.approx_count_distinct("invitee_id", rsd).cast("double").alias("new_invitees_est"))


def approx_city_new_invitees(scoped: DataFrame, home_city: DataFrame, cfg: ReportConfig,
                             rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated yesterday and month-to-date new invitees per home city.

    Sums of per-manager estimates, like the exact city report sums per-manager counts.
    """
    yd = in_range("ordered_at", cfg.yesterday, cfg.today)
    mtd = in_range("ordered_at", cfg.month_start, cfg.today)
    acq = drop_null_keys(scoped.filter(is_acquisition(cfg) & (yd | mtd)), ["manager_name"])
    per_manager = acq.groupBy("manager_name").agg(
        F.approx_count_distinct(F.when(yd, F.col("invitee_id")), rsd).alias("yd"),
        F.approx_count_distinct(F.when(mtd, F.col("invitee_id")), rsd).alias("mtd"))
    joined = home_city.join(per_manager, "manager_name", "left")
    return joined.groupBy("city").agg(
        F.coalesce(F.sum("yd"), F.lit(0)).cast("double").alias("yd_new_est"),
        F.coalesce(F.sum("mtd"), F.lit(0)).cast("double").alias("mtd_new_est"))


def approx_referrer_lifetime_invitees(scoped: DataFrame, cfg: ReportConfig,
                                      lg_buckets: int = 13) -> DataFrame:
    """Estimated lifetime distinct new invitees per referrer id, over all its managers.

    Most of the many referrers have few invitees, so this uses sketches that grow with what
    they hold, up to 2 ** `lg_buckets` buckets (about 1% standard error). A referrer with only
    NULL invitees has 0.
    """
    rows = drop_null_keys(scoped.filter(is_acquisition(cfg)), ["referrer_id"])
    return rows.groupBy("referrer_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("invitee_id", lg_buckets)), F.lit(0))
        .cast("double").alias("lifetime_new_est"))
