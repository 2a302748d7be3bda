"""Data-quality audits of the raw ledger and its lookups.

Each audit explains where report numbers can surprise: repeated rows, repeated user ids,
shared nicknames, missing profiles, unmatched cities, codes outside the label maps. Counts
over a possibly hot key are taken in two stages, so map-side combining absorbs the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import (
    cents_to_amount,
    default_reason,
    keyword_match,
    label_codes,
)
from ledgerlens.operators.ledger import (
    attach_cost_city,
    attach_referrer_profile,
    attach_user_roles,
)
from ledgerlens.schemas import REWARD_LEDGER

KNOWN_ORDER_TYPES = ("COMMON", "RENEWAL", "order_reward", "order_add")
KNOWN_RECORD_TYPES = ("master", "adjustment", "unbind_rentals", "forfeiture")


def duplicate_ledger_rows(rewards: DataFrame) -> DataFrame:
    """Full rows stored more than once (NULLs equal), with their number of copies."""
    cols = [f.name for f in REWARD_LEDGER.fields]
    return (rewards.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def duplicate_user_keys(users: DataFrame) -> DataFrame:
    """User ids stored more than once, with copies and distinct non-NULL nicknames."""
    per_name = users.groupBy("openid", "nick_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("openid")
            .agg(F.sum("n").cast("long").alias("copies"),
                 F.count("nick_name").alias("nick_names"))
            .filter(F.col("copies") > 1))


def referrers_without_profile(live: DataFrame, profiles: DataFrame) -> DataFrame:
    """Referrer ids on live rows with no profile, with their live row counts."""
    counts = (live.filter(F.col("openid").isNotNull())
              .groupBy("openid").agg(F.count(F.lit(1)).alias("row_count")))
    return (counts.join(profiles.select("openid"), "openid", "left_anti")
            .select(F.col("openid").alias("referrer_id"), "row_count"))


def orphan_city_ids(rewards: DataFrame, profiles: DataFrame, cities: DataFrame) -> DataFrame:
    """City ids on ledger or profile rows (deleted ones included) that match no city."""
    ids = (rewards.select(F.lit("reward_ledger").alias("source"),
                          F.col("reward_city_id").alias("city_id"))
           .unionByName(profiles.select(F.lit("referrer_profiles").alias("source"),
                                        F.col("city_id")))
           .filter(F.col("city_id").isNotNull()))
    counts = ids.groupBy("source", "city_id").agg(F.count(F.lit(1)).alias("row_count"))
    known = cities.select(F.col("id").alias("city_id"))
    return counts.join(known, "city_id", "left_anti").select("source", "city_id", "row_count")


def referrer_manager_switches(live: DataFrame) -> DataFrame:
    """Referrers whose live rows name more than one manager id."""
    pairs = (live.filter(F.col("openid").isNotNull())
             .groupBy("openid", "biz_manager").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("openid")
            .agg(F.count("biz_manager").alias("managers"),
                 F.sum("n").cast("long").alias("row_count"))
            .filter(F.col("managers") > 1)
            .select(F.col("openid").alias("referrer_id"), "managers", "row_count"))


def shared_manager_names(live: DataFrame, users: DataFrame) -> DataFrame:
    """Nicknames that stand for more than one manager id on live rows."""
    managers = live.filter(F.col("biz_manager").isNotNull()).select("biz_manager").distinct()
    named = managers.join(users.select(F.col("openid").alias("biz_manager"),
                                       F.col("nick_name").alias("manager_name")),
                          "biz_manager")
    return (named.filter(F.col("manager_name").isNotNull())
            .groupBy("manager_name").agg(F.count_distinct("biz_manager").alias("manager_ids"))
            .filter(F.col("manager_ids") > 1))


def ledger_quality_summary(rewards: DataFrame, cities: DataFrame) -> DataFrame:
    """Row counts per data-quality check over every raw ledger row."""
    known_city = cities.select(F.col("id").alias("_city_id"), F.lit(True).alias("_known"))
    checked = rewards.join(known_city.distinct(),
                           rewards.reward_city_id == known_city._city_id, "left")
    order = F.col("order_num")
    checks = {
        "null_order_num": order.isNull(),
        "padded_order_num": order.isNotNull() & order.rlike(r"^[\x09-\x0D\p{Z}]|[\x09-\x0D\p{Z}]$"),
        "null_create_time": F.col("create_time").isNull(),
        "null_is_deleted": F.col("is_deleted").isNull(),
        "soft_deleted": F.col("is_deleted") == 1,
        "status_deleted": F.col("status") == "deleted",
        "unknown_order_type": ~F.coalesce(F.col("order_type").isin(*KNOWN_ORDER_TYPES),
                                          F.lit(False)),
        "unknown_record_type": ~F.coalesce(F.col("record_type").isin(*KNOWN_RECORD_TYPES),
                                           F.lit(False)),
        "unmatched_cost_city": F.col("reward_city_id").isNotNull() & F.col("_known").isNull(),
    }
    counts = checked.agg(*[F.count(F.when(c, 1)).alias(k) for k, c in checks.items()])
    per_check = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("row_count"))
        for n in checks])).alias("c")).select("c.*")
    repeated = (duplicate_ledger_rows(rewards)
                .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long")
                     .alias("row_count"))
                .select(F.lit("repeated_row").alias("check_name"), "row_count"))
    return per_check.unionByName(repeated)


def adjustment_reason_audit(live: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct reasons on live rows (NULL read as the no-reason text) with row counts."""
    text = default_reason("adjust_reasons", cfg.no_reason).alias("adjust_reason")
    return (live.select(text).groupBy("adjust_reason").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("keyword_hit", keyword_match("adjust_reason", cfg.cancel_keywords)))


def code_label_audit(live: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every raw code of the three coded columns, its label and its live row count.

    One scan: the three columns are stacked into (code_kind, code) pairs before grouping.
    """
    stacked = live.select(F.explode(F.array(
        F.struct(F.lit("order_type").alias("code_kind"), F.col("order_type").alias("code")),
        F.struct(F.lit("channel_level").alias("code_kind"), F.col("channel_level").alias("code")),
        F.struct(F.lit("record_type").alias("code_kind"), F.col("record_type").alias("code")),
    )).alias("c")).select("c.*")
    counts = stacked.groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("row_count"))
    label = (F.when(F.col("code_kind") == "order_type",
                    label_codes("code", cfg.billing_type_labels))
             .when(F.col("code_kind") == "channel_level",
                   label_codes("code", cfg.channel_tier_labels))
             .otherwise(label_codes("code", cfg.record_kind_labels)))
    return counts.select("code_kind", "code", label.alias("label"), "row_count")


def cost_city_lookup(live: DataFrame, cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    return attach_cost_city(live, cities, cfg).select("order_num", "reward_city_id", "cost_city")


def ledger_user_roles(live: DataFrame, users: DataFrame) -> DataFrame:
    return attach_user_roles(live, users).select(
        "order_num", "invitee_openid", "invitee_name", "invitee_phone", "openid",
        "referrer_name", "referrer_phone", "biz_manager", "manager_name")


def referrer_profile_lookup(live: DataFrame, profiles: DataFrame, cities: DataFrame,
                            cfg: ReportConfig) -> DataFrame:
    return attach_referrer_profile(live, profiles, cities, cfg).select(
        "order_num", "openid", "referrer_city", "referrer_created_at")


def ledger_amounts(live: DataFrame) -> DataFrame:
    return live.select("order_num",
                       F.col("order_amount").alias("order_amount_cents"),
                       cents_to_amount("order_amount").alias("order_amount"),
                       F.col("reward").alias("reward_cents"),
                       cents_to_amount("reward").alias("reward_amount"))
