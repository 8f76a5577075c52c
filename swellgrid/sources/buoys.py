"""Buoy export ingestion and the long-to-wide pivot.

The export is long: one row per platform, time, position and variable
code.  Only configured ``(platform, code)`` pairs inside the load window
are kept.  Platforms and spots are small dimensions joined by key (the
planner broadcasts them when their measured size allows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import parse_instant
from ..operators import merge
from ..plans.publish import publish

# Buoy variable code -> published column, for the codes that are pivoted.
PIVOT_CODES = {
    "VHM0": "significant_wave_height_m",
    "VTPK": "peak_wave_period_s",
    "VMDR": "mean_wave_direction_deg",
    "VTM02": "mean_wave_period_s",
    "TEMP": "sea_surface_temperature_c",
    "VAVH": "average_upper_third_wave_height_m",
    "VAVT": "average_upper_third_wave_period_s",
    "VZMX": "maximum_wave_height_zero_crossing_m",
    "VEMH": "estimated_maximum_wave_height_m",
    "VGHS": "generic_significant_wave_height_m",
    "VGTA": "generic_average_wave_period_s",
}

BUOY_ROW_COLUMNS = [
    "platform_id", "observation_time", "variable", "spot_id", "latitude", "longitude",
    "value", "value_qc", "institution", "doi", "product_doi",
]

PIVOT_KEYS = ["spot_id", "platform_id", "observation_time", "latitude", "longitude"]

BUOY_ROWS = (
    "platform_id STRING, observation_time TIMESTAMP, variable STRING, spot_id BIGINT, "
    "latitude DOUBLE, longitude DOUBLE, value DOUBLE, value_qc INT, institution STRING, "
    "doi STRING, product_doi STRING"
)


def resolve_names(names: DataFrame, spots: DataFrame) -> DataFrame:
    """Exact, case-sensitive spot-name match; the smallest id wins on a shared name.

    ``names`` has a ``name`` column; adds ``spot_id`` (NULL when unmatched)
    and ``matched``.
    """
    ids = spots.groupBy(F.col("spot_name").alias("name")).agg(F.min("spot_id").alias("spot_id"))
    return names.join(ids, "name", "left").withColumn("matched", F.col("spot_id").isNotNull())


def with_file_order(readings: DataFrame) -> DataFrame:
    """Add each export row's file and row position, which define file order."""
    return readings.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


@dataclass
class BuoyLoad:
    rows: DataFrame
    quarantine: DataFrame
    unknown_platforms: DataFrame


def configured_readings(readings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Readings of the codes that a platform is configured for, typed, with the spot and the file order.

    ``platforms`` has the resolved ``spot_id``.  A time that can't be parsed
    is NULL beside its text; NaN values become NULL.  The platforms are written
    first: by their measured size, the join sends them to the readings and
    never gathers the readings instead.
    """
    known = publish(platforms.sparkSession, platforms.select("platform_id", "spot_id", "variables"), "buoy-platforms")
    ordered = readings if "_row" in readings.columns else with_file_order(readings)
    value = F.when(~F.isnan("value"), F.col("value"))
    return ordered.join(known, "platform_id").where(
        F.array_contains("variables", F.col("variable"))
    ).withColumns({"observation_time": parse_instant(F.col("time")), "value": value}).select(*BUOY_ROW_COLUMNS, "time", "_file", "_row")


def ingest_buoy_export(
    readings: DataFrame,
    platforms: DataFrame,
    spots: DataFrame,
    start: str | None = None,
    end: str | None = None,
    target: DataFrame | None = None,
) -> BuoyLoad:
    """Configured, windowed, deduplicated and typed buoy rows.

    Times are ISO text converted to UTC; unparseable text goes to
    quarantine.  A platform whose spot name matches no spot fails as a
    whole.  NaN values become NULL.  One row per (platform, time, code):
    the later export row in file order wins, and the winners are upserted
    into ``target`` (empty by default).
    """
    plat = resolve_names(platforms.withColumnRenamed("spot_name", "name"), spots)
    unknown = plat.where(~F.col("matched")).select("platform_id", F.col("name").alias("spot_name"))
    known = plat.where(F.col("matched")).select("platform_id", "spot_id", "variables")
    configured = configured_readings(readings, known)
    quarantine = configured.where(F.col("observation_time").isNull()).select(
        "platform_id", "time", "variable", F.lit("unparseable_time").alias("reason")
    )
    kept = configured.where(F.col("observation_time").isNotNull())
    if start is not None:
        kept = kept.where(F.col("observation_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        kept = kept.where(F.col("observation_time") < F.lit(end).cast("timestamp"))
    batch = kept.select(*BUOY_ROW_COLUMNS, "_file", "_row")
    key = ["platform_id", "observation_time", "variable"]
    order = F.struct("_file", "_row")
    if target is None:
        target = merge.empty_like(readings.sparkSession, BUOY_ROWS)
    rows = merge.upsert_latest(target, batch, key, order)
    return BuoyLoad(rows, quarantine, unknown)


def buoy_pivot(rows: DataFrame) -> DataFrame:
    """Long to wide: max per code per (spot, platform, time, position).

    ``variable_count`` counts every row of the group, unpivoted codes
    included; ``value_qc`` is not used.
    """
    aggs = [
        F.max(F.when(F.col("variable") == code, F.col("value"))).alias(name)
        for code, name in PIVOT_CODES.items()
    ]
    return rows.groupBy(*PIVOT_KEYS).agg(*aggs, F.count(F.lit(1)).alias("variable_count"))
