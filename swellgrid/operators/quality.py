"""Data-quality checks.  Each returns the violating rows as a DataFrame.

The checks are generic: a table, its columns and a rule.  Key checks
pre-aggregate per key before any shuffle-heavy step (a ``groupBy`` is
combined map-side), and relationship checks anti-join the distinct child
keys, not the child rows, against the parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    """A value as text; timestamps in ISO form without zone."""
    return c.cast("string")


def not_null_violations(df: DataFrame, table: str, columns: Sequence[str], row_key: Column) -> DataFrame:
    """One row per (column, offending row) with a NULL in a required column; one scan."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(
        F.lit("not_null").alias("rule"),
        F.lit(table).alias("table_name"),
        F.explode(missing).alias("column_name"),
        as_text(row_key).alias("row_key"),
    )


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring at least twice, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(as_text(F.col(column)).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where("n_rows > 1")
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"
        )
    )


def key_text(columns: Sequence[str]) -> Column:
    """Key values joined with '|', NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(as_text(F.col(c)), F.lit("")) for c in columns])


def grain_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Composite keys occurring more than once; NULLs group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where("row_count > 1")
        .select(F.lit(table).alias("table_name"), key_text(keys).alias("key_text"), "row_count")
    )


def relationship_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the child row count."""
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_k"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull())
    return keys.join(parents, "_k", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        as_text(F.col("_k")).alias("value"),
        "n_rows",
    )


def accepted_value_violations(values: Column, df: DataFrame, field: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact text), with counts."""
    return (
        df.select(values.alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(list(accepted)))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(field).alias("field"), "value", "n_rows")
    )


def range_violations(df: DataFrame, table: str, rules: dict[str, Column], row_key: Column) -> DataFrame:
    """One row per non-NULL value that fails its column's rule; one scan.

    ``rules`` maps columns to the condition that a possible value meets.
    """
    values = F.array(
        *[
            F.struct(
                F.lit(f"{table}.{c}").alias("rule"),
                F.col(c).cast("double").alias("value"),
                (F.col(c).isNotNull() & ~ok).alias("fails"),
            )
            for c, ok in rules.items()
        ]
    )
    return df.select(as_text(row_key).alias("row_key"), F.inline(values)).where("fails").select("rule", "row_key", "value")


def one_active_violations(stations: DataFrame) -> DataFrame:
    """Spots of the registry whose active-station count is not exactly one."""
    return (
        stations.groupBy("spot_id")
        .agg(F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_count"))
        .where("active_count != 1")
    )


def overlapping_windows(stations: DataFrame) -> DataFrame:
    """Pairs of registry rows of one spot whose half-open windows overlap.

    Windows are ``[valid_from, valid_to)`` with NULL unbounded; windows that
    only touch pass.  Candidates are found without comparing all pairs of a
    spot: rows are ranked by start, and the rows that start inside a window
    form one contiguous run of ranks after it, found with a running count.
    Each candidate pair is then tested with the exact overlap rule.
    """
    s = stations.select("spot_id", "tide_station_id", "valid_from", "valid_to")
    start_key = F.coalesce(F.unix_micros("valid_from"), F.lit(-(2**62)))
    end_key = F.coalesce(F.unix_micros("valid_to"), F.lit(2**62))
    ranked = s.withColumn("_s", start_key).withColumn("_e", end_key).withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("spot_id").orderBy("_s", "tide_station_id")),
    )
    # Events: each start counts one; each end asks how many starts lie before it.
    starts = ranked.select("spot_id", F.col("_s").alias("_t"), F.lit(0).alias("_kind"),
                           F.lit(None).cast("long").alias("_r"))
    ends = ranked.select("spot_id", F.col("_e").alias("_t"), F.lit(1).alias("_kind"), "_r")
    ev = starts.unionByName(ends)
    w = Window.partitionBy("spot_id").orderBy("_t", F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = ev.withColumn("_n", F.sum(1 - F.col("_kind")).over(w)).where("_kind = 1")
    runs = counted.select("spot_id", F.col("_r").alias("_ra"), F.col("_n").alias("_last"))
    # Rows with an equal start and a smaller rank also precede; they pair through their own run.
    cand = runs.where(F.col("_last") > F.col("_ra")).select(
        "spot_id", "_ra", F.explode(F.sequence(F.col("_ra") + 1, F.col("_last"))).alias("_rb")
    )
    a = ranked.select("spot_id", F.col("_r").alias("_ra"), F.col("tide_station_id").alias("a_id"),
                      F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    b = ranked.select("spot_id", F.col("_r").alias("_rb"), F.col("tide_station_id").alias("b_id"),
                      F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"))
    pairs = cand.join(a, ["spot_id", "_ra"]).join(b, ["spot_id", "_rb"])
    overlap = (
        (F.col("a_from").isNull() | F.col("b_to").isNull() | (F.col("a_from") < F.col("b_to")))
        & (F.col("b_from").isNull() | F.col("a_to").isNull() | (F.col("b_from") < F.col("a_to")))
    )
    return (
        pairs.where(overlap & (F.col("a_id") != F.col("b_id")))
        .select(
            "spot_id",
            F.least("a_id", "b_id").alias("station_a"),
            F.greatest("a_id", "b_id").alias("station_b"),
        )
        .distinct()
    )


def invalid_periods(stations: DataFrame) -> DataFrame:
    """Registry rows whose start is not before their end, both being set."""
    return stations.where(
        F.col("valid_from").isNotNull()
        & F.col("valid_to").isNotNull()
        & (F.col("valid_from") >= F.col("valid_to"))
    ).select("tide_station_id", "valid_from", "valid_to")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
