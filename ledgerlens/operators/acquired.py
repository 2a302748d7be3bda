"""What becomes of acquired orders, and whether their customers were new at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import keyword_match, label_codes
from ledgerlens.operators import ledger as L
from ledgerlens.operators.rewards import single_live_rows
from ledgerlens.plans.runtime import materialize
from ledgerlens.sources.tables import LedgerTables


def order_durations(rows: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per order: `days` from its start to its cancellation, else to the ledger's last day, and
    whether it was `cancelled`. An order of one row and an override order never are."""
    day = F.col("create_time").cast("date")
    ends = (F.col("record_type") == "unbind_rentals") | keyword_match("adjust_reasons", cfg.cancel_keywords)
    orders = rows.groupBy("order_num").agg(
        F.min(day).alias("start"), F.count(F.lit(1)).alias("rows"), F.min(F.when(ends, day)).alias("end"))
    end = F.when((F.col("rows") > 1) & ~L.override_predicate("order_num", cfg), F.col("end"))
    last_day = F.lit(rows.agg(F.max(day)).first()[0]).cast("date")
    return orders.select("order_num", F.datediff(F.coalesce(end, last_day), "start").alias("days"),
                         end.isNotNull().cast("int").alias("cancelled"))


def acquired_order_survival(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """Per manager: the share of acquired orders not yet cancelled after each number of days.

    Orders too young to tell count as long as they have lasted, and then drop out of the number at
    risk (the Kaplan-Meier estimate). A manager has a row for day 0 and for each number of days
    at which an order was cancelled. An order counts once for each manager on its acquisitions.
    """
    rows = materialize(single_live_rows(tables.reward_ledger).na.drop(subset=["order_num", "create_time"]).select(
        "order_num", "biz_manager", "create_time", "order_type", "record_type", "adjust_reasons"))
    acquired = rows.filter(label_codes("order_type", cfg.billing_type_labels) == cfg.acquisition_label)
    names = L.user_role(tables.app_users, "manager").filter("manager_name IS NOT NULL")
    credited = (acquired.select("order_num", F.col("biz_manager").alias("manager_key")).distinct()
                .join(names, "manager_key").select("order_num", "manager_name").distinct())
    lengths = credited.join(order_durations(rows, cfg), "order_num").groupBy("manager_name", "days").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cancelled").alias("cancelled"))
    # From here on, a manager has at most one row for each day that the ledger spans.
    starts = F.struct(F.lit(0).alias("days"), F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("cancelled"))
    own = F.struct("days", "orders", "cancelled")
    lengths = (lengths.select("manager_name", F.inline(F.array(own, starts))).groupBy("manager_name", "days")
               .agg(F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled")))
    by_days = Window.partitionBy("manager_name").orderBy("days")
    at_risk = F.sum("orders").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lengths.withColumn("at_risk", at_risk).withColumn("surviving_share", kept)
            .filter("days = 0 OR cancelled > 0")
            .select("manager_name", "days", "at_risk", "cancelled", "surviving_share"))


def phone_key(phone: str) -> Column:
    """The last 11 digits of a phone number; NULL if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 11, F.substring(digits, -11, 11))


def existing_customer_acquisitions(tables: LedgerTables, scoped: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Acquisitions whose customer had ordered before, under the same account or the same phone.

    Each account and each phone is reduced to its earliest order. Accounts that share a phone are
    therefore never paired with each other, however many they are.
    """
    orders = materialize(
        L.live_rows(tables.reward_ledger).filter("order_num IS NOT NULL")
        .groupBy(F.trim("order_num").alias("order_num"), F.col("invitee_openid").alias("invitee_id"))
        .agg(F.min("create_time").alias("started_at")))
    starts = materialize(orders.groupBy("order_num").agg(F.min("started_at").alias("started_at")).filter("started_at IS NOT NULL"))
    accounts = materialize(
        orders.filter("invitee_id IS NOT NULL").select("order_num", "invitee_id").join(starts, "order_num")
        .groupBy("invitee_id").agg(F.min("started_at").alias("account_start")))
    phones = materialize(
        tables.app_users.select(F.col("openid").alias("invitee_id"), phone_key("phone_num").alias("phone"))
        .filter("phone IS NOT NULL").distinct().join(accounts, "invitee_id"))
    shared = materialize(phones.groupBy("phone").agg(F.min("account_start").alias("phone_start")))
    reached = phones.join(shared, "phone").groupBy("invitee_id").agg(F.min("phone_start").alias("phone_start"))
    customers = accounts.join(reached, "invitee_id", "left").select(
        "invitee_id", "account_start", F.least("account_start", "phone_start").alias("first_started_at"))
    acquired = (L.acquisitions(scoped, cfg).filter("invitee_id IS NOT NULL")
                .select(F.trim("order_id").alias("order_num"), "invitee_id").distinct())
    return (acquired.join(starts, "order_num").join(customers, "invitee_id").filter("first_started_at < started_at")
            .select("order_num", "invitee_id", "started_at", "first_started_at",
                    (F.col("account_start") < F.col("started_at")).alias("same_account")))
