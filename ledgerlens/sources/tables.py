"""Reading the five input tables with fixed, checked schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import INPUT_SCHEMAS


class SchemaError(ValueError):
    """An input table lacks a column of its fixed schema."""


def _checked_cast(name: str, source: T.DataType, target: T.DataType, table: str) -> Column:
    c = F.col(name)
    if source == target:
        return c
    converted = c.try_cast(target)
    message = f"{table}.{name}: value cannot be read as {target.simpleString()}"
    # A number that comes back changed, such as 1.7 read as a whole number, has lost a part.
    lossy = (converted.try_cast(source) != c if isinstance(source, T.NumericType)
             else F.lit(False))
    return (F.when(c.isNotNull() & (converted.isNull() | lossy), F.raise_error(F.lit(message)))
            .otherwise(converted).alias(name))


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the columns of `schema` from `df`, in schema order and with schema types.

    A missing column raises `SchemaError` at once; a value that cannot take its type fails
    the job when it is read, whatever the session's ANSI setting. Values are otherwise
    unchanged: no trimming, no case change, NULLs kept.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table} lacks columns {missing}")
    return df.select(*[
        _checked_cast(f.name, present[f.name], f.dataType, table).alias(f.name)
        for f in schema.fields
    ])


def check_values(*tables: DataFrame | None) -> None:
    """Read every value of conformed tables, so that one that cannot take its type fails here."""
    for table in tables:
        if table is not None:
            table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)"))).collect()


@dataclass(frozen=True)
class LedgerTables:
    """The reward ledger and its companion tables, each conformed to its fixed schema."""

    reward_ledger: DataFrame
    app_users: DataFrame
    referrer_profiles: DataFrame
    city_settings: DataFrame
    tracked_managers: DataFrame | None = None

    def replace_ledger(self, ledger: DataFrame) -> "LedgerTables":
        return LedgerTables(ledger, self.app_users, self.referrer_profiles,
                            self.city_settings, self.tracked_managers)


def read_table(spark: SparkSession, location: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read `<location>/<name>.<fmt>` and conform it to the table's fixed schema."""
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    return conform(spark.read.format(fmt).load(path), INPUT_SCHEMAS[name], name)


def scan_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                with_tracked: bool = True) -> LedgerTables:
    """Read and check the ledger tables stored under `location`."""
    return LedgerTables(
        reward_ledger=read_table(spark, location, "reward_ledger", fmt),
        app_users=read_table(spark, location, "app_users", fmt),
        referrer_profiles=read_table(spark, location, "referrer_profiles", fmt),
        city_settings=read_table(spark, location, "city_settings", fmt),
        tracked_managers=(read_table(spark, location, "tracked_managers", fmt)
                          if with_tracked else None),
    )


def tables_from_frames(reward_ledger: DataFrame, app_users: DataFrame,
                       referrer_profiles: DataFrame, city_settings: DataFrame,
                       tracked_managers: DataFrame | None = None) -> LedgerTables:
    """Conform tables loaded some other way (a catalog, JDBC, test rows)."""
    return LedgerTables(
        conform(reward_ledger, INPUT_SCHEMAS["reward_ledger"], "reward_ledger"),
        conform(app_users, INPUT_SCHEMAS["app_users"], "app_users"),
        conform(referrer_profiles, INPUT_SCHEMAS["referrer_profiles"], "referrer_profiles"),
        conform(city_settings, INPUT_SCHEMAS["city_settings"], "city_settings"),
        None if tracked_managers is None else
        conform(tracked_managers, INPUT_SCHEMAS["tracked_managers"], "tracked_managers"),
    )


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of configuration values, planned as a local relation."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(r, fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
