"""Jobs for stations, buoys, name resolution and the staged raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge
from ..session import prepare_session
from ..sources import buoys, payloads, staging
from ..sources.tables import RawTables
from .publish import publish


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    prepare_session(spark)
    return RawTables(spark, data_dir)


# -- staged tables and windows ----------------------------------------------

def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table under unit-suffixed staging names."""
    return staging.stage_weather(_raw(spark, data_dir).weather_hourly)


def staged_marine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marine table under unit-suffixed staging names."""
    return staging.stage_marine(_raw(spark, data_dir).marine_hourly)


def in_run_window(df: DataFrame, run_date: str) -> DataFrame:
    """Rows whose UTC date lies in ``[run_date, run_date + 7 days]``.

    The window depends only on the run's scheduled date, so a retry loads
    the same rows.
    """
    day = F.to_date(F.col("observation_time"))
    start = F.lit(run_date).cast("date")
    return df.where(day.between(start, F.date_add(start, 7)))


def run_window(spark: SparkSession, data_dir: str, run_date: str = "2026-11-07") -> DataFrame:
    """Weather rows inside a run's load window."""
    w = _raw(spark, data_dir).weather_hourly
    return in_run_window(w, run_date).select("spot_id", "observation_time")


# -- stations ---------------------------------------------------------------

def station_candidates(raw: RawTables) -> DataFrame:
    """Typed candidates of each spot's latest station catalog."""
    return payloads.decode_station_catalog(payloads.latest_catalogs(raw.feed_payloads)).rows


def station_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened candidates of each spot's latest station catalog."""
    return station_candidates(_raw(spark, data_dir)).select(
        "spot_id", "position", "tide_station_id", "distance_to_spot_km", "source", "license",
        "commercial_use",
    )


def _catalog_spots(raw: RawTables) -> DataFrame:
    latest = payloads.validate(payloads.latest_catalogs(raw.feed_payloads), "station_catalog")
    return latest.where(F.col("reason").isNull()).select(
        F.col("item_key").try_cast("bigint").alias("spot_id")
    )


def replace_retired_station(spark: SparkSession, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole registry after handing spots over to new stations, written in one step.

    Changes for spots without an active station are written beside it.
    """
    updated, rejected = merge.replace_station(registry, changes)
    publish(spark, rejected, "tide_stations-rejected")
    return publish(spark, updated, "tide_stations")


# -- names and buoys --------------------------------------------------------

def resolve_spot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot ids for the names used by buoy platforms and results pages."""
    raw = _raw(spark, data_dir)
    names = (
        raw.buoy_platforms.select(F.lit("platform").alias("origin"), F.col("spot_name").alias("name"))
        .unionByName(
            raw.heat_pages.select(F.lit("event").alias("origin"), F.col("spot_name").alias("name"))
        )
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return buoys.resolve_names(names, raw.surf_spots).select("origin", "name", "spot_id", "matched")


def load_buoys(raw: RawTables, start: str | None = None, end: str | None = None) -> buoys.BuoyLoad:
    return buoys.ingest_buoy_export(raw.buoy_readings, raw.buoy_platforms, raw.surf_spots, start, end)


def ingest_buoy_export(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
    write: bool = True,
) -> DataFrame:
    """Configured, windowed and deduplicated buoy rows with their spot.

    Readings with unreadable times and platforms of unknown spots are written beside them.
    """
    load = load_buoys(_raw(spark, data_dir), start, end)
    if not write:
        return load.rows
    publish(spark, load.quarantine, "buoy_rows-quarantine")
    publish(spark, load.unknown_platforms, "buoy_rows-unknown-platforms")
    return publish(spark, load.rows, "buoy_rows")


def buoy_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded buoy readings pivoted to one row per spot, platform, time and position."""
    return buoys.buoy_pivot(load_buoys(_raw(spark, data_dir)).rows)
