"""Fixed schemas of the input tables and of the ledgers derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()
MONEY = T.DecimalType(22, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REWARD_LEDGER = _struct(
    ("order_num", S),
    ("openid", S),
    ("invitee_openid", S),
    ("biz_manager", S),
    ("reward_city_id", L),
    ("order_amount", L),
    ("reward", L),
    ("create_time", TS),
    ("order_type", S),
    ("channel_level", S),
    ("record_type", S),
    ("status", S),
    ("adjust_reasons", S),
    ("is_deleted", I),
)
APP_USERS = _struct(("openid", S), ("nick_name", S), ("phone_num", S))
REFERRER_PROFILES = _struct(("openid", S), ("city_id", L), ("create_time", TS))
CITY_SETTINGS = _struct(("id", L), ("city_name", S))
TRACKED_MANAGERS = _struct(("manager_name", S))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "reward_ledger": REWARD_LEDGER,
    "app_users": APP_USERS,
    "referrer_profiles": REFERRER_PROFILES,
    "city_settings": CITY_SETTINGS,
    "tracked_managers": TRACKED_MANAGERS,
}

# Enriched ledger: live rows with names, cities, labels and amounts.
ENRICHED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "referrer_id",
    "invitee_id",
    "invitee_name",
    "invitee_phone",
    "referrer_name",
    "referrer_phone",
    "referrer_city",
    "referrer_created_at",
    "manager_id",
    "manager_name",
    "cost_city",
    "order_amount",
    "reward_amount",
    "ordered_at",
    "raw_order_type",
    "billing_type",
    "channel_tier",
    "record_kind",
    "status",
    "adjust_reason",
)

# Reconciled ledger: the enriched columns without the raw order type and the reason.
LEDGER_COLUMNS: tuple[str, ...] = tuple(
    c for c in ENRICHED_COLUMNS if c not in ("raw_order_type", "adjust_reason")
)

# The columns that the reports and their metrics read.
REPORT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "referrer_id",
    "invitee_id",
    "referrer_name",
    "referrer_city",
    "referrer_created_at",
    "manager_name",
    "ordered_at",
    "billing_type",
)

KPI_COLUMNS: tuple[str, ...] = (
    "yd_referrers",
    "mtd_referrers",
    "yd_active",
    "mtd_active",
    "net_active",
    "yd_new",
    "mtd_new",
)
