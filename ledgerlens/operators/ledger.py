"""From the raw reward ledger to the reconciled ledger.

The enriched ledger is the live ledger with names, the referrer's home city, the cost city,
labels and amounts. Reconciliation then applies the order rules:

* a lone row of an order always survives, whatever its kind;
* in an order of several rows only adjustments whose reason holds no cancellation keyword
  survive, each judged alone (so the master row of such an order always goes);
* an override order keeps only its newest row, whatever its kind or reason;
* rows without an order number are dropped.

Row counts per order are taken after the lookups, so a user id stored twice in `app_users`
doubles the row and turns a lone row into a two-row order. That is kept on purpose: it is
how the programme's ledger has always been reconciled.

Scale notes. Reconciliation reads the enriched ledger twice and joins nothing back: the
clean adjustments are a filter, and the one other row an order may keep comes from a single
aggregation per `order_id` (row count, lone candidate, newest override row) that Spark
combines map-side, so a hot order is reduced in every task before the shuffle, which a window
over `order_id` could not do. The per-row audit (`cancellation_flags`) joins written counts
back on `order_id`, where adaptive execution splits a skewed order; a hot referrer is split in
the same way (`attach_referrer`). Tables built from configuration (aliases, excluded cities)
are broadcast explicitly, since their size is bounded by the configuration. The dimension
lookups are left to Spark's size-based planning: a broadcast under
`spark.sql.autoBroadcastJoinThreshold` or one that adaptive execution picks from measured
sizes, else a sort-merge join that adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.expressions import (
    cents_to_amount,
    default_reason,
    keyword_match,
    label_codes,
    live_predicate,
)
from ledgerlens.plans.runtime import materialize
from ledgerlens.schemas import ENRICHED_COLUMNS, LEDGER_COLUMNS
from ledgerlens.sources.tables import LedgerTables, literal_table


# ---------------------------------------------------------------------------------------
# Filters on the raw ledger
# ---------------------------------------------------------------------------------------

def live_rows(rewards: DataFrame) -> DataFrame:
    """Rows that are neither soft-deleted nor marked 'deleted' (NULL in either drops)."""
    return rewards.filter(live_predicate())


def override_predicate(order: str | Column, cfg: ReportConfig) -> Column:
    c = F.col(order) if isinstance(order, str) else order
    if not cfg.override_orders:
        return F.lit(False)
    return c.isin(list(cfg.override_orders))


def split_orders(live: DataFrame, cfg: ReportConfig, order_col: str = "order_num") -> DataFrame:
    """Label rows 'override' or 'regular'; rows without an order number are in neither."""
    return (live.filter(F.col(order_col).isNotNull())
            .withColumn("branch", F.when(override_predicate(order_col, cfg), "override")
                        .otherwise("regular")))


# ---------------------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------------------

def alias_map(cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(src_name, dst_name): cost-city aliases by name and by id, first entry winning.

    Its size is bounded by the number of configured aliases.
    """
    spark = cities.sparkSession
    by_name = literal_table(
        spark, [(i, s, d) for i, (s, d) in enumerate(cfg.city_aliases)],
        "priority int, src_name string, dst_name string")
    by_id = literal_table(
        spark, [(len(cfg.city_aliases) + i, s, d) for i, (s, d) in enumerate(cfg.city_alias_ids)],
        "priority int, src_id bigint, dst_id bigint")
    src = cities.select(F.col("id").alias("src_id"), F.col("city_name").alias("src_name"))
    dst = cities.select(F.col("id").alias("dst_id"), F.col("city_name").alias("dst_name"))
    resolved = (by_id.join(src, "src_id").join(dst, "dst_id", "left")
                .select("priority", "src_name", "dst_name"))
    pairs = by_name.unionByName(resolved).filter(F.col("src_name").isNotNull())
    first = pairs.groupBy("src_name").agg(
        F.min_by("dst_name", "priority").alias("dst_name"))
    return first


def cost_city_dimension(cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(cost_city_id, cost_city): a city's name with aliases applied once, '' for NULL.

    It is written out, since Spark overestimates the size of joined tables and would shuffle the whole
    ledger to look up a few cities.
    """
    aliases = F.broadcast(alias_map(cities, cfg))
    return materialize(cities.join(aliases, cities.city_name == aliases.src_name, "left")
            .select(F.col("id").alias("cost_city_id"),
                    F.when(F.col("src_name").isNotNull(), F.col("dst_name"))
                    .otherwise(F.coalesce(F.col("city_name"), F.lit("")))
                    .alias("cost_city")))


def excluded_city_names(cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Names excluded from the referrer scope: listed names plus names of listed ids.

    At most one row per configured name or id, since city ids are unique.
    """
    spark = cities.sparkSession
    listed = literal_table(spark, [(n,) for n in cfg.excluded_cities], "city_name string")
    by_id = (cities.filter(F.col("id").isin(list(cfg.excluded_city_ids)))
             .select("city_name")) if cfg.excluded_city_ids else listed.limit(0)
    return listed.unionByName(by_id).filter(F.col("city_name").isNotNull()).distinct()


def referrer_profile_dimension(profiles: DataFrame, cities: DataFrame,
                               cfg: ReportConfig) -> DataFrame:
    """(profile_openid, referrer_city, referrer_created_at): the profile's city, no aliases."""
    c = cities.select(F.col("id").alias("profile_city_id"),
                      F.col("city_name").alias("referrer_city"))
    return (profiles.join(c, profiles.city_id == c.profile_city_id, "left")
            .select(F.col("openid").alias("profile_openid"), "referrer_city",
                    F.col("create_time").alias("referrer_created_at")))


def user_role(users: DataFrame, role: str) -> DataFrame:
    """(`role`_key, `role`_name, `role`_phone) projection of app_users for one role."""
    return users.select(F.col("openid").alias(f"{role}_key"),
                        F.col("nick_name").alias(f"{role}_name"),
                        F.col("phone_num").alias(f"{role}_phone"))


# ---------------------------------------------------------------------------------------
# Lookups on live rows (each returns the live columns plus the looked-up ones)
# ---------------------------------------------------------------------------------------

def attach_cost_city(live: DataFrame, cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    dim = cost_city_dimension(cities, cfg)
    return (live.join(dim, live.reward_city_id == dim.cost_city_id, "left")
            .drop("cost_city_id")
            .withColumn("cost_city", F.coalesce(F.col("cost_city"), F.lit(""))))


def present_users(users: DataFrame, rows: DataFrame, role: str, key: str) -> DataFrame:
    """The `role` projection of app_users narrowed to ids that occur in `rows[key]`, written
    out so that its measured size decides the join.

    Managers are few however large the ledger grows, so their narrowed table is broadcast
    under Spark's size threshold; a large one is joined by sort-merge as before.
    """
    ids = (rows.select(F.col(key).alias(f"{role}_key"))
           .filter(F.col(f"{role}_key").isNotNull()).distinct())
    return materialize(user_role(users, role).join(ids, f"{role}_key", "left_semi"))


ROLE_KEYS = {"invitee": "invitee_openid", "manager": "biz_manager", "referrer": "openid"}


def attach_user_roles(live: DataFrame, users: DataFrame,
                      roles: tuple[str, ...] = tuple(ROLE_KEYS)) -> DataFrame:
    """Names and phones of the `roles`; a repeated user id repeats rows.

    The manager lookup reads only the managers present (see `present_users`), except on a
    stream.
    """
    out = live
    for role in roles:
        key = ROLE_KEYS[role]
        if role == "manager" and not live.isStreaming:
            dim = present_users(users, live, role, key)
        else:
            dim = user_role(users, role)
        out = out.join(dim, out[key] == dim[f"{role}_key"], "left").drop(f"{role}_key")
    return out


def attach_referrer_profile(live: DataFrame, profiles: DataFrame, cities: DataFrame,
                            cfg: ReportConfig) -> DataFrame:
    dim = referrer_profile_dimension(profiles, cities, cfg)
    return (live.join(dim, live.openid == dim.profile_openid, "left")
            .drop("profile_openid"))


def referrer_people(users: DataFrame, profiles: DataFrame, cities: DataFrame,
                    cfg: ReportConfig) -> DataFrame:
    """User and profile data combined per id (`referrer_key`) and written out."""
    profile = referrer_profile_dimension(profiles, cities, cfg)
    user = user_role(users, "referrer")
    return materialize(
        user.join(profile, user.referrer_key == profile.profile_openid, "full_outer")
        .withColumn("referrer_key", F.coalesce("referrer_key", "profile_openid"))
        .drop("profile_openid"))


def attach_referrer(live: DataFrame, users: DataFrame, profiles: DataFrame, cities: DataFrame,
                    cfg: ReportConfig) -> DataFrame:
    """Name, phone and profile of the referrer in one lookup.

    The ledger is joined on the referrer id once, with a written table (`referrer_people`), by a
    join whose two sides are shuffled for it alone, which is what adaptive execution needs to
    split the rows of a hot referrer.
    """
    people = referrer_people(users, profiles, cities, cfg)
    return live.join(people, live.openid == people.referrer_key, "left").drop("referrer_key")


# ---------------------------------------------------------------------------------------
# Enriched ledger
# ---------------------------------------------------------------------------------------

def entry_values(cfg: ReportConfig) -> dict[str, Column]:
    """The enriched columns that come from the ledger row itself, by their names."""
    return {
        "order_id": F.col("order_num"),
        "referrer_id": F.col("openid"),
        "invitee_id": F.col("invitee_openid"),
        "manager_id": F.col("biz_manager"),
        "cost_city": F.col("cost_city"),
        "order_amount": cents_to_amount("order_amount"),
        "reward_amount": cents_to_amount("reward"),
        "ordered_at": F.col("create_time"),
        "raw_order_type": F.col("order_type"),
        "billing_type": label_codes("order_type", cfg.billing_type_labels),
        "channel_tier": label_codes("channel_level", cfg.channel_tier_labels),
        "record_kind": label_codes("record_type", cfg.record_kind_labels),
        "status": F.col("status"),
        "adjust_reason": default_reason("adjust_reasons", cfg.no_reason),
    }


def ledger_entries(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """Live rows with labels, amounts and the cost city, but without any name (14 columns)."""
    live = attach_cost_city(live_rows(tables.reward_ledger), tables.city_settings, cfg)
    return live.select(*(value.alias(name) for name, value in entry_values(cfg).items()))


def enriched_ledger(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """Live rows with names, cities, labels and amounts (21 columns)."""
    live = live_rows(tables.reward_ledger)
    joined = attach_cost_city(live, tables.city_settings, cfg)
    joined = attach_user_roles(joined, tables.app_users, ("invitee", "manager"))
    joined = attach_referrer(joined, tables.app_users, tables.referrer_profiles,
                             tables.city_settings, cfg)
    values = entry_values(cfg)
    return joined.select(*(values.get(name, F.col(name)).alias(name) for name in ENRICHED_COLUMNS))


# ---------------------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------------------

def keyword_hit(cfg: ReportConfig) -> Column:
    return keyword_match(F.col("adjust_reason"), cfg.cancel_keywords)


def clean_adjustment(cfg: ReportConfig) -> Column:
    """An adjustment whose reason holds no cancellation keyword (NULL kind is not one)."""
    return (F.col("record_kind") == cfg.adjustment_label) & ~keyword_hit(cfg)


def order_row_counts(enriched: DataFrame) -> DataFrame:
    """(order_id, row_count) over enriched rows with an order number."""
    return (enriched.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count")))


def regular_rows(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    return enriched.filter(F.col("order_id").isNotNull()
                           & ~override_predicate("order_id", cfg))


def override_rows(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    return enriched.filter(override_predicate("order_id", cfg))


def cancellation_flags(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Regular rows with their order's row count, keyword hit and cancellation flag.

    flag is 0 for a lone row or a keyword-free adjustment, else 1; kept rows have flag 0.
    The counts are written out, so that the join is free to split the rows of a hot order.
    """
    regular = regular_rows(enriched, cfg)
    counts = materialize(order_row_counts(regular).withColumnRenamed("row_count", "rows_in_order"))
    return (regular.join(counts, "order_id")
            .withColumn("keyword_hit", keyword_hit(cfg))
            .withColumn("flag", F.when(F.col("rows_in_order") == 1, 0)
                        .when((F.col("record_kind") == cfg.adjustment_label)
                              & ~F.col("keyword_hit"), 0)
                        .otherwise(1).cast("int")))


def latest_key(columns: tuple[str, ...]) -> Column:
    """Newest first; NULL times lose; remaining ties fall to the other columns."""
    return F.struct(F.col("ordered_at").isNotNull().alias("has_time"),
                    *[F.col(c) for c in ("ordered_at",) + tuple(
                        c for c in columns if c != "ordered_at")])


def latest_per_order(rows: DataFrame, columns: tuple[str, ...] = ENRICHED_COLUMNS) -> DataFrame:
    """The newest row of each order: one `max` per order, combined before the shuffle.

    Ties on the time are broken by the remaining columns, so the choice does not depend on
    partitioning or row order.
    """
    best = rows.groupBy("order_id").agg(F.max(latest_key(columns)).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in columns])


def order_state(enriched: DataFrame, cfg: ReportConfig, columns: tuple[str, ...] = LEDGER_COLUMNS,
                keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Per order: its row count, its only candidate that is not a clean adjustment, and the
    newest row if it is an override order.

    One aggregation keyed by `order_id`, combined map-side, so every order costs one row
    of state however many rows it has. `lone` matters only when the count is 1. With further
    `keys`, the state is that of each of the order's parts.
    """
    clean = F.coalesce(clean_adjustment(cfg), F.lit(False))
    is_override = override_predicate("order_id", cfg)
    present = tuple(c for c in ENRICHED_COLUMNS if c in enriched.columns)
    return (enriched.filter(F.col("order_id").isNotNull())
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("n"),
                F.max(F.when(~is_override & ~clean, F.struct(*columns))).alias("lone"),
                F.max(F.when(is_override, latest_key(present))).alias("latest")))


def kept_row(cfg: ReportConfig, columns: tuple[str, ...] = LEDGER_COLUMNS) -> Column:
    """From an order's state: the row it keeps besides its clean adjustments, else NULL.

    An override order keeps its newest row; a regular order of one row keeps that row.
    """
    latest_row = F.struct(*[F.col(f"latest.{c}").alias(c) for c in columns])
    return (F.when(override_predicate("order_id", cfg), latest_row)
            .when(F.col("n") == 1, F.col("lone")))


def kept_order_row(state: DataFrame, cfg: ReportConfig,
                   columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """(order_id, row): the kept row of each order's state."""
    return state.select("order_id", kept_row(cfg, columns).alias("row"))


def clean_regular_rows(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Keyword-free adjustments of regular orders: they survive whatever else the order holds."""
    return regular_rows(enriched, cfg).filter(F.coalesce(clean_adjustment(cfg), F.lit(False)))


def reconciled_ledger(enriched: DataFrame, cfg: ReportConfig,
                      columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """Apply the order rules to the enriched ledger (19 columns, repeats kept).

    The surviving rows are the clean adjustments of regular orders, selected by a filter,
    plus at most one more row per order (its lone row, or an override order's newest row),
    taken from one map-side-combined aggregation per order. Nothing is joined back.
    """
    kept = (kept_order_row(order_state(enriched, cfg, columns), cfg, columns)
            .filter(F.col("row").isNotNull()).select("row.*"))
    return clean_regular_rows(enriched, cfg).select(*columns).unionByName(kept)


def reconciled_ledger_by_flags(enriched: DataFrame, cfg: ReportConfig,
                               columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """The same rules through the per-row cancellation flags of `cancellation_flags`.

    Kept as a second statement of the rules; it joins the order counts back to every row.
    """
    flagged = cancellation_flags(enriched, cfg).filter(F.col("flag") == 0)
    latest = latest_per_order(override_rows(enriched, cfg))
    return flagged.select(*columns).unionByName(latest.select(*columns))


def reconciled_ledger_by_window(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The same rules written as one pass of windows over `order_id`.

    Kept as an independent statement of the rules; the grouped form above is the one used,
    since a window puts every row of an order into one task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("order_id")
    ordered = w.orderBy(F.desc(latest_key(ENRICHED_COLUMNS)))
    e = (enriched.filter(F.col("order_id").isNotNull())
         .withColumn("n", F.count(F.lit(1)).over(w))
         .withColumn("rn", F.row_number().over(ordered)))
    keep = F.when(override_predicate("order_id", cfg), F.col("rn") == 1).otherwise(
        (F.col("n") == 1) | F.coalesce(clean_adjustment(cfg), F.lit(False)))
    return e.filter(keep).select(*LEDGER_COLUMNS)


def reconciliation_dropped_rows(enriched: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Enriched rows that reconciliation removes, each with its reason.

    'null_order' for rows without an order number, 'cancelled' for flagged regular rows,
    'superseded' for override rows other than the one kept. Identical copies of the kept
    override row are grouped and counted first, so a hot override order is never gathered
    into one task; then every copy but the kept one is emitted.
    """
    cols = ENRICHED_COLUMNS
    null_order = (enriched.filter(F.col("order_id").isNull())
                  .withColumn("drop_reason", F.lit("null_order")))
    cancelled = (cancellation_flags(enriched, cfg).filter(F.col("flag") == 1)
                 .select(*cols).withColumn("drop_reason", F.lit("cancelled")))
    over = override_rows(enriched, cfg)
    copies = over.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    kept = latest_per_order(over)
    # One kept row per override order: bounded by the configured override list.
    kept_s = F.broadcast(kept.select("order_id", F.struct(*cols).alias("kept")))
    joined = copies.alias("r").join(kept_s.alias("k"), "order_id", "left")
    is_kept = F.coalesce(
        reduce(lambda a, b: a & b,
               [F.col(c).eqNullSafe(F.col(f"kept.{c}")) for c in cols if c != "order_id"]),
        F.lit(False))
    dropped = F.col("copies") - F.when(is_kept, 1).otherwise(0)
    superseded = (joined.withColumn("dropped", dropped)
                  .withColumn("_copy", F.explode(F.array_repeat(F.lit(0),
                                                                F.col("dropped").cast("int"))))
                  .select(*cols).withColumn("drop_reason", F.lit("superseded")))
    return null_order.unionByName(cancelled).unionByName(superseded)


def order_reconciliation_outcomes(enriched: DataFrame, reconciled: DataFrame,
                                  cfg: ReportConfig) -> DataFrame:
    """Per order: enriched rows, rows kept by reconciliation, and the override flag."""
    before = order_row_counts(enriched).withColumnRenamed("row_count", "enriched_rows")
    after = (reconciled.groupBy("order_id").agg(F.count(F.lit(1)).alias("kept_rows")))
    return (before.join(after, "order_id", "left")
            .select("order_id", "enriched_rows",
                    F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
                    override_predicate("order_id", cfg).alias("is_override")))


def scoped_ledger(reconciled: DataFrame, cities: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Reconciled rows outside the excluded referrer cities; a NULL city stays.

    The excluded names form a table bounded by the configuration, so it is broadcast.
    """
    names = F.broadcast(excluded_city_names(cities, cfg)
                        .withColumnRenamed("city_name", "excluded_city"))
    return (reconciled.join(names, reconciled.referrer_city == names.excluded_city,
                            "left_anti"))


def acquisitions(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Rows whose billing label is the acquisition label (compared exactly)."""
    return ledger.filter(F.col("billing_type") == cfg.acquisition_label)


