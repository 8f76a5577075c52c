"""Keyed merges on immutable tables: latest-wins upsert, first-write-wins
backfill, and the station registry's type-2 changes.

Parquet has no ``MERGE``; a merge here is a DataFrame that *is* the merged
table, written to a new location by the caller.  Batch winners are chosen
with a grouped ``max_by``/``min_by`` over an explicit ordering struct, an
aggregate Spark combines map-side, so a key repeated many times in one
batch never concentrates its rows in one task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(batch: DataFrame, keys: Sequence[str], order: Column, latest: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or least ``order``.

    Name the ``columns`` that are wanted beside the keys where the batch has
    more: the others are then neither sorted nor shuffled.
    """
    value_cols = [c for c in columns or batch.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    picked = batch.groupBy(*keys).agg(pick(F.struct(*value_cols), order).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def upsert_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Insert-or-replace by key.

    The batch winner per key (greatest ``order``) replaces the whole target
    row, NULLs included; target keys absent from the batch stay unchanged;
    new keys are added.  Re-applying the same batch gives the same table.
    ``batch`` must carry the target's columns plus any ordering columns,
    which are dropped.
    """
    cols = target.columns
    winners = pick_per_key(batch, keys, order, latest=True, columns=cols).select(*cols)
    kept = target.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(winners)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """First write wins: add batch rows only for keys the target lacks.

    Among batch rows of one key the least ``order`` wins.  Re-running with
    the result as the target changes nothing.
    """
    cols = target.columns
    first = pick_per_key(batch, keys, order, latest=False, columns=cols).select(*cols)
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def empty_like(spark, ddl: str) -> DataFrame:
    """An empty table with the declared schema."""
    return spark.createDataFrame([], ddl)


def add_validity_columns(registry: DataFrame) -> DataFrame:
    """Give a legacy registry its validity columns where they are absent.

    Absent columns are added as ``is_active`` true and open bounds; present
    columns keep their values, so re-running changes nothing.
    """
    defaults = {
        "is_active": F.lit(True),
        "valid_from": F.lit(None).cast("timestamp"),
        "valid_to": F.lit(None).cast("timestamp"),
    }
    missing = {k: v for k, v in defaults.items() if k not in registry.columns}
    return registry.withColumns(missing) if missing else registry


def replace_station(registry: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hand spots over to new stations at a change instant.

    ``changes`` holds ``spot_id``, the new ``tide_station_id``,
    ``change_time`` and any new registry attributes.  For each change whose
    spot has an active row, that row gets ``valid_to = change_time`` and
    ``is_active = false``, and a new active row opens at ``change_time`` with
    an open end.  Other rows stay exactly as they were.  Returns the new
    registry and the rejected changes (spots without an active row).
    """
    active = registry.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "spot_id", F.col("tide_station_id").alias("_old_id")
    )
    matched = changes.join(active, "spot_id", "left")
    rejected = matched.where(F.col("_old_id").isNull()).drop("_old_id").dropDuplicates()
    accepted = matched.where(F.col("_old_id").isNotNull())
    closing = accepted.select(F.col("_old_id").alias("tide_station_id"), "change_time")
    r = registry.alias("r").join(closing.alias("c"), "tide_station_id", "left")
    closed = F.col("c.change_time").isNotNull()
    updated = r.select(
        *[
            (
                F.when(closed, F.col("c.change_time")).otherwise(F.col("r.valid_to")).alias(c)
                if c == "valid_to"
                else F.when(closed, F.lit(False)).otherwise(F.col("r.is_active")).alias(c)
                if c == "is_active"
                else F.col(f"r.{c}").alias(c)
            )
            for c in registry.columns
        ]
    )
    new_cols = []
    for c, t in registry.dtypes:
        if c == "valid_from":
            new_cols.append(F.col("change_time").cast(t).alias(c))
        elif c == "valid_to":
            new_cols.append(F.lit(None).cast(t).alias(c))
        elif c == "is_active":
            new_cols.append(F.lit(True).alias(c))
        elif c in accepted.columns:
            new_cols.append(F.col(c).cast(t).alias(c))
        else:
            new_cols.append(F.lit(None).cast(t).alias(c))
    # A spot with several active rows closes them all and opens one.
    opened = accepted.drop("_old_id").dropDuplicates(["spot_id", "tide_station_id", "change_time"]).select(*new_cols)
    return updated.unionByName(opened), rejected
