"""The reconciled ledger with names looked up last.

Reconciliation counts an order's rows as the lookups leave them, where a user id stored twice
doubles a row. The names themselves play no part in the order rules. So orders are reconciled from
the ledger's own columns first, and names are looked up only for the entries that survive, and only
those that the caller's columns need. The lookups hold one row per id with everything stored under
it, so they also tell which sole entries were doubled after all and have to go. Nothing wider than
the columns asked for is shuffled or written.

`ledgerlens.operators.ledger.reconciled_ledger` states the same rules over the enriched ledger,
which the audits read in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.operators import ledger as L
from ledgerlens.plans.runtime import materialize
from ledgerlens.schemas import ENRICHED_COLUMNS, LEDGER_COLUMNS
from ledgerlens.sources.tables import LedgerTables

INVITEE_FIELDS = ("invitee_name", "invitee_phone")
MANAGER_FIELDS = ("manager_name", "manager_phone")
REFERRER_FIELDS = ("referrer_name", "referrer_phone", "referrer_city", "referrer_created_at")

#: How an entry survives: as the sole row of its order, as the newest of an override order, or, as
#: a clean adjustment, whatever else its order holds (NULL).
STANDING = "standing"
SOLE, NEWEST = "sole", "newest"


@dataclass(frozen=True)
class Lookup:
    """What one id of an entry leads to: one row per `id`, with all that is stored under it.

    `found` is an array of structs of the `fields`. Without fields, `found` holds only how
    often the id is stored, for ids stored more than once.
    """

    key: str
    table: DataFrame
    fields: tuple[str, ...]


def entry_columns() -> tuple[str, ...]:
    """The enriched columns that an entry has before any name is looked up."""
    looked_up = {*INVITEE_FIELDS, *MANAGER_FIELDS, *REFERRER_FIELDS}
    return tuple(c for c in ENRICHED_COLUMNS if c not in looked_up)


def gathered_people(tables: LedgerTables, referrers: DataFrame) -> DataFrame:
    """One row per user or referrer `id`: the `users` stored under it, and whether it `refers`.

    All lookups read this one table, so that the users are shuffled once and not for each role.
    """
    user = F.struct(F.col("nick_name").alias("name"), F.col("phone_num").alias("phone")).alias("user")
    users = tables.app_users.select(F.col("openid").alias("id"), user, F.lit(False).alias("refers"))
    both = users.unionByName(referrers.select("id", F.lit(True).alias("refers")), allowMissingColumns=True)
    # Shuffled before they are grouped, so that no task sorts all the users that it reads.
    return materialize(both.repartition("id").groupBy("id").agg(
        F.collect_list("user").alias("users"), F.max("refers").alias("refers")))


def name_lookups(tables: LedgerTables, entries: DataFrame, cfg: ReportConfig,
                 columns: tuple[str, ...] = LEDGER_COLUMNS) -> list[Lookup]:
    """The lookups of invitees, managers and referrers for the `columns` asked for.

    Managers and referrers are few beside the users, so their tables hold only those that
    `entries` name. Tables are written out so that adaptive execution can split a join with them.
    """
    def named(key: str) -> DataFrame:
        return entries.select(F.col(key).alias("id")).filter("id IS NOT NULL").distinct()

    def found_as(fields: tuple[str, ...]) -> Column:
        return F.transform("users", lambda u: F.struct(
            *(u[part].alias(field) for part, field in zip(("name", "phone"), fields)))).alias("found")

    people = gathered_people(tables, named("referrer_id"))
    users = people.filter(F.size("users") > 0)
    if set(INVITEE_FIELDS) & set(columns):
        invitees = Lookup("invitee_id", users.select("id", found_as(INVITEE_FIELDS)), INVITEE_FIELDS)
    else:
        times = people.select("id", F.size("users").alias("found")).filter("found > 1")
        invitees = Lookup("invitee_id", materialize(times), ())

    present = users.join(materialize(named("manager_id")), "id", "left_semi")
    managers = Lookup("manager_id", materialize(present.select("id", found_as(MANAGER_FIELDS))), MANAGER_FIELDS)

    profiles = L.referrer_profile_dimension(tables.referrer_profiles, tables.city_settings, cfg)
    referrers = (people.filter("refers").select("id", F.explode_outer("users").alias("user"))
                 .join(profiles.withColumnRenamed("profile_openid", "id"), "id", "left")
                 .select("id", F.struct(F.col("user.name").alias("referrer_name"),
                                        F.col("user.phone").alias("referrer_phone"),
                                        "referrer_city", "referrer_created_at").alias("found"))
                 .groupBy("id").agg(F.collect_list("found").alias("found")))
    # Referrers come first: their names repeat, so they take little room in the shuffle by invitee.
    return [Lookup("referrer_id", materialize(referrers), REFERRER_FIELDS), invitees, managers]


def surviving_entries(entries: DataFrame, shared: DataFrame, cfg: ReportConfig,
                      columns: tuple[str, ...]) -> DataFrame:
    """The entries that the order rules keep, each once, with `columns`, `rank` and `standing`.

    `shared` is a written table of the orders with more than one entry (see `shared_orders`). All that
    such a regular order keeps are its clean adjustments, so its other entries are taken out by a
    join. No whole entries are gathered per order, which would have every task that reads the ledger
    sort all that it reads, and the join is free to split a hot order. `rank` orders the entries of
    an override order and is NULL for others.
    """
    clean = L.clean_regular_rows(entries, cfg).select(*columns, F.lit(None).cast("string").alias(STANDING))
    others = L.regular_rows(entries, cfg).filter(~F.coalesce(L.clean_adjustment(cfg), F.lit(False)))
    sole = others.join(shared, "order_id", "left_anti").select(*columns, F.lit(SOLE).alias(STANDING))
    newest = (L.override_rows(entries, cfg).groupBy("order_id")
              .agg(F.max(F.struct(L.latest_key(entry_columns()).alias("rank"),
                                  F.struct(*columns).alias("entry"))).alias("latest"))
              .select("latest.entry.*", F.lit(NEWEST).alias(STANDING), "latest.rank"))
    return clean.unionByName(sole).unionByName(newest, allowMissingColumns=True)


def shared_orders(counts: DataFrame) -> DataFrame:
    """The ids of orders with more than one entry, from `order_row_counts`."""
    return counts.filter("row_count > 1").select("order_id")


def standing_of_order(cfg: ReportConfig) -> Column:
    """The standing of the one entry that an order keeps besides its clean adjustments."""
    return F.when(L.override_predicate("order_id", cfg), F.lit(NEWEST)).otherwise(F.lit(SOLE))


def _attached(rows: DataFrame, lookup: Lookup, fields: list[str]) -> DataFrame:
    """`rows` with the `fields` of a lookup.

    An id stored more than once repeats a clean adjustment and removes a sole row, whose order
    then has several. The newest row of an override order takes the greatest of its fields, as
    the tie-break between the doubled rows would.
    """
    table = lookup.table.select(F.col("id").alias("wanted_id"), "found")
    joined = rows.join(table, F.col(lookup.key) == F.col("wanted_id"), "left")
    sole, newest = (F.coalesce(F.col(STANDING) == s, F.lit(False)) for s in (SOLE, NEWEST))
    if not lookup.fields:
        times = F.when(newest, 1).otherwise(F.coalesce(F.col("found"), F.lit(1))).cast("int")
        return (joined.filter(~sole | F.col("found").isNull())
                .select(*rows.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
                .select(*rows.columns))
    found = F.when(newest, F.array(F.array_max("found"))).otherwise(F.col("found"))
    return (joined.filter(~sole | F.col("found").isNull() | (F.size("found") == 1))
            .select(*rows.columns, F.explode_outer(found).alias("one"))
            .select(*rows.columns, *(F.col(f"one.{f}").alias(f) for f in fields)))


def with_names(rows: DataFrame, lookups: list[Lookup], columns: tuple[str, ...]) -> DataFrame:
    """Surviving entries with the looked-up ones among `columns`; their other columns stay."""
    for lookup in lookups:
        rows = _attached(rows, lookup, [f for f in lookup.fields if f in columns])
    return rows


def carried_columns(columns: tuple[str, ...]) -> tuple[str, ...]:
    """The entry's own columns that `columns` and the lookups need."""
    needed = {*columns, "invitee_id", "manager_id", "referrer_id"}
    return tuple(c for c in entry_columns() if c in needed)


def reconciled_ledger(tables: LedgerTables, cfg: ReportConfig,
                      columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """The reconciled ledger's `columns`, repeats kept."""
    entries = L.ledger_entries(tables, cfg)
    lookups = name_lookups(tables, entries, cfg, columns)
    shared = materialize(shared_orders(L.order_row_counts(entries)))
    rows = surviving_entries(entries, shared, cfg, carried_columns(columns))
    return with_names(rows, lookups, columns).select(*columns)
