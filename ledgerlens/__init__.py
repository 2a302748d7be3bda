"""Ledger reconciliation and referral KPIs on Spark.

Reads a reward ledger with its user, referrer-profile and city tables, reconciles cancelled
and superseded entries, and computes yesterday, month-to-date and lifetime acquisition
metrics per city, sales manager and referrer.
"""

from ledgerlens.config import PROGRAMME, ReportConfig

__all__ = ["PROGRAMME", "ReportConfig"]
