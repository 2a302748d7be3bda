"""What the rewards cost: monthly statements, rewards not taken back, cost per new customer.

Rewards are summed over the live ledger itself, not over the reconciled one: a reward was paid
whether or not its row survives the order rules, and clawbacks are rows of their own. A row that
was extracted twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import cents_to_amount, keyword_match, label_codes
from ledgerlens.operators import ledger as L
from ledgerlens.operators import survivors
from ledgerlens.sources.tables import LedgerTables


def single_live_rows(rewards: DataFrame) -> DataFrame:
    """Live rows, each once however often it is stored."""
    return L.live_rows(rewards).distinct()


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def _amount(cents: Column) -> Column:
    """The sum of `cents` as an amount; 0 where there is none."""
    return cents_to_amount(F.coalesce(F.sum(cents.cast("decimal(22,0)")), F.lit(0)))


def missing_parts() -> Column:
    """Why a row can't be settled: the names of what it lacks, or an empty text."""
    needed = {"openid": "no referrer", "reward": "no reward", "create_time": "no time"}
    return F.concat_ws(", ", *(F.when(F.col(c).isNull(), F.lit(why)) for c, why in needed.items()))


def unsettled_rows(rows: DataFrame) -> DataFrame:
    """Rows that belong to no statement, each with its `reason`."""
    return rows.withColumn("reason", missing_parts()).filter("reason != ''")


def reward_statements(rows: DataFrame) -> DataFrame:
    """Per month and referrer: entries and the amounts that are settled, open and both.

    Amounts can be negative, since clawbacks count in the month in which they were entered.
    """
    settled = F.col("status") == "settled"
    whole = rows.filter(missing_parts() == "")
    return whole.groupBy(_month("create_time").alias("settlement_month"), F.col("openid").alias("referrer_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        _amount(F.when(settled, F.col("reward"))).alias("settled_amount"),
        _amount(F.when(~settled, F.col("reward"))).alias("open_amount"),
        _amount(F.col("reward")).alias("total_amount"))


def unrecovered_cancellations(rewards: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Cancelled orders whose rewards were not fully taken back.

    An order is cancelled if it has several rows and one of them ends the lease or names a
    cancellation in its reason. Override orders never are.
    """
    reward = F.coalesce(F.col("reward"), F.lit(0))
    ends = ((F.col("record_type") == "unbind_rentals")
            | keyword_match("adjust_reasons", cfg.cancel_keywords))
    orders = (single_live_rows(rewards)
              .filter(F.col("order_num").isNotNull() & ~L.override_predicate("order_num", cfg))
              .groupBy("order_num").agg(
                  F.count(F.lit(1)).alias("rows"), F.max(F.coalesce(ends, F.lit(False))).alias("cancelled"),
                  _amount(F.greatest(reward, F.lit(0))).alias("granted_amount"),
                  _amount(F.greatest(-reward, F.lit(0))).alias("reclaimed_amount")))
    open_amount = (F.col("granted_amount") - F.col("reclaimed_amount")).cast("decimal(22,2)")
    return (orders.filter("rows > 1 AND cancelled")
            .select("order_num", "granted_amount", "reclaimed_amount", open_amount.alias("unrecovered_amount"))
            .filter("unrecovered_amount > 0"))


def city_acquisition_cost(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """Per city that bears the cost and month: rewards for acquisitions and customers won.

    The two measures come from different stages of the ledger. Each is summed up to one row for
    a city and month before they meet, so neither multiplies the other.
    """
    keys = ["cost_city", "order_month"]
    acquired = label_codes("order_type", cfg.billing_type_labels) == cfg.acquisition_label
    rows = single_live_rows(tables.reward_ledger).filter(acquired & F.col("create_time").isNotNull())
    spent = (L.attach_cost_city(rows, tables.city_settings, cfg)
             .groupBy("cost_city", _month("create_time").alias("order_month"))
             .agg(_amount(F.col("reward")).alias("reward_amount")))
    kept = survivors.reconciled_ledger(tables, cfg, ("invitee_id", "cost_city", "ordered_at", "billing_type"))
    customers = (L.acquisitions(kept, cfg).filter("ordered_at IS NOT NULL AND invitee_id IS NOT NULL")
                 .select("cost_city", _month("ordered_at").alias("order_month"), "invitee_id").distinct()
                 .groupBy(keys).agg(F.count(F.lit(1)).alias("won")))
    won = F.coalesce("won", F.lit(0))
    cost = F.when(won > 0, F.round(F.col("reward_amount") / won, 2)).cast("decimal(22,2)")
    return spent.join(customers, keys, "left").select(
        *keys, "reward_amount", won.alias("new_invitees"), cost.alias("cost_per_invitee"))
