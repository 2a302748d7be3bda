"""Report parameters.

Every business rule that the reports depend on is a field of `ReportConfig`, so one frozen
object fixes a run. `PROGRAMME` holds the settings of the referral programme the reports are
written for; a caller passes its own `ReportConfig` to change any of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Labels that the enriched ledger shows for raw codes. A code absent from a map passes
# through unchanged and NULL stays NULL.
BILLING_TYPE_LABELS: tuple[tuple[str, str], ...] = (
    ("COMMON", "有效拉新"),  # a new customer: the only acquisition code
    ("RENEWAL", "续租"),  # renewal
    ("order_reward", "续租"),  # renewal reward
    ("order_add", "特殊补单-首单"),  # manual first-order supplement
)
CHANNEL_TIER_LABELS: tuple[tuple[str, str], ...] = (
    ("standard", "标准"),
    ("gold", "金牌"),
    ("diamond", "钻石"),
)
RECORD_KIND_LABELS: tuple[tuple[str, str], ...] = (
    ("master", "主记录"),  # primary record
    ("unbind_rentals", "退租"),  # lease cancellation
    ("adjustment", "调整单"),  # adjustment
    ("forfeiture", "作废"),  # void
)

# The billing labels that mark an acquisition and a renewal, the record label of an adjustment, the text
# that replaces a missing adjustment reason, and the city of a manager with no known city.
ACQUISITION_LABEL = "有效拉新"
RENEWAL_LABEL = "续租"
ADJUSTMENT_LABEL = "调整单"
NO_REASON = "无"
UNKNOWN_CITY = "未知"

# Substrings of an adjustment reason that mark the adjustment as a cancellation:
# lease ended, rent refund, existing user.
CANCEL_KEYWORDS: tuple[str, ...] = ("退租", "租金退款", "老用户")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    Cities can be named directly or by their `city_settings` id; ids are resolved to names
    on the cluster, so every id sharing an excluded name is excluded as well.
    """

    as_of: dt.date
    excluded_cities: tuple[str, ...] = ()
    excluded_city_ids: tuple[int, ...] = ()
    # (source name, target name) and (source id, target id) cost-city aliases; the first
    # entry for a source wins and targets are not followed further.
    city_aliases: tuple[tuple[str, str], ...] = ()
    city_alias_ids: tuple[tuple[int, int], ...] = ()
    override_orders: tuple[str, ...] = ()
    cancel_keywords: tuple[str, ...] = CANCEL_KEYWORDS
    active_threshold: int = 3
    # None keeps every manager; otherwise the manager report keeps only these names.
    # `tracked_managers_table` reads the list from the tracked_managers table instead.
    manager_allowlist: tuple[str, ...] | None = None
    tracked_managers_table: bool = False
    unknown_city: str = UNKNOWN_CITY
    acquisition_label: str = ACQUISITION_LABEL
    renewal_label: str = RENEWAL_LABEL
    adjustment_label: str = ADJUSTMENT_LABEL
    no_reason: str = NO_REASON
    billing_type_labels: tuple[tuple[str, str], ...] = BILLING_TYPE_LABELS
    channel_tier_labels: tuple[tuple[str, str], ...] = CHANNEL_TIER_LABELS
    record_kind_labels: tuple[tuple[str, str], ...] = RECORD_KIND_LABELS

    def at(self, as_of: dt.date) -> "ReportConfig":
        """The same parameters for another report date."""
        return replace(self, as_of=as_of)

    @property
    def today(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time())

    @property
    def yesterday(self) -> dt.datetime:
        return self.today - dt.timedelta(days=1)

    @property
    def month_start(self) -> dt.datetime:
        return self.today.replace(day=1)

    @property
    def report_date(self) -> str:
        """The run stamp, yyyyMMdd."""
        return self.as_of.strftime("%Y%m%d")


# Settings of the programme the reports are published for: report date, cities excluded
# from the referrer scope (by id), cost-city aliases (by id), the two override orders whose
# newest row always stands, and the tracked-manager list kept in its own table.
PROGRAMME = ReportConfig(
    as_of=dt.date(2026, 1, 15),
    excluded_city_ids=(5, 6),
    city_alias_ids=((7, 2), (8, 1)),
    override_orders=("RX1900000000000000001", "1900000000000000002"),
    tracked_managers_table=True,
)
