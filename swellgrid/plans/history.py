"""Forecast-revision and archive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conditions as cond
from ..sources import staging
from .archives import archive
from .ingest import backfill_archive
from .surf import SurfModel

# Revision stems: (published stem, staged weather column, unit suffix).
REVISED_VARIABLES = [
    ("air_temperature", "air_temperature_c", "_c"),
    ("wind_speed", "wind_speed_kmh", "_kmh"),
    ("wind_gusts", "wind_gusts_kmh", "_kmh"),
    ("precipitation", "precipitation_mm", "_mm"),
    ("cloud_cover", "cloud_cover_pct", "_pct"),
]


def forecast_revisions_of(vintages: DataFrame, aligned: DataFrame) -> DataFrame:
    """Older forecast minus the latest forecast, signed and absolute.

    ``vintages`` are staged forecast vintages; ``aligned`` are aligned hours
    carrying the latest forecast in their weather columns.  Wind direction is
    carried from both sides but not differenced.
    """
    v = vintages.alias("v")
    a = aligned.alias("a")
    joined = v.join(
        a,
        (F.col("v.spot_id") == F.col("a.spot_id"))
        & (F.col("v.observation_time") == F.col("a.observation_time")),
        "inner",
    )
    cols = [
        F.col("v.spot_id").alias("spot_id"),
        F.col("v.observation_time").alias("observation_time"),
        F.col("v.forecast_horizon_days").alias("forecast_horizon_days"),
    ]
    for stem, name, unit in REVISED_VARIABLES:
        f, act = F.col(f"v.{name}"), F.col(f"a.{name}")
        cols += [
            f.alias(f"forecast_{stem}{unit}"),
            act.alias(f"actual_{stem}{unit}"),
            (f - act).alias(f"{stem}_error"),
            F.abs(f - act).alias(f"{stem}_abs_error"),
        ]
    cols += [
        F.col("v.wind_direction_deg").alias("forecast_wind_direction_deg"),
        F.col("a.wind_direction_deg").alias("actual_wind_direction_deg"),
    ]
    return joined.select(*cols)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast vintage at an aligned hour compared with the latest forecast."""
    m = SurfModel(spark, data_dir)
    aligned = cond.align_feeds(m.geometry, m.weather, m.marine)
    return forecast_revisions_of(staging.stage_forecast(m.raw.forecast_vintages), aligned)


def forecast_revision_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum revision size per spot and horizon."""
    r = forecast_revisions(spark, data_dir)
    return r.groupBy("spot_id", "forecast_horizon_days").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("wind_speed_abs_error").alias("mean_abs_wind_speed_error"),
        F.avg("air_temperature_abs_error").alias("mean_abs_air_temperature_error"),
        F.avg("wind_gusts_abs_error").alias("mean_abs_wind_gusts_error"),
        F.max("wind_speed_abs_error").alias("max_abs_wind_speed_error"),
    )


def historical_conditions_of(weather: DataFrame, marine: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both archives joined hour by hour with spot attributes; no scoring."""
    w = staging.stage_weather_archive(weather.drop("latitude", "longitude"))
    m = staging.stage_marine_archive(marine.drop("latitude", "longitude"))
    s = profiles.select("spot_id", "spot_name", "timezone", "break_orientation_deg")
    return (
        w.join(m, ["spot_id", "observation_time"], "inner")
        .join(s, "spot_id", "inner")
        .select(
            "spot_id", "observation_time", "spot_name", "timezone", "break_orientation_deg",
            "air_temperature_c", "precipitation_mm", "cloud_cover_pct", "visibility_m",
            "wind_speed_kmh", "wind_direction_deg", "wind_gusts_kmh",
            "wave_height_m", "wave_direction_deg", "wave_period_s",
            "swell_height_m", "swell_direction_deg", "swell_period_s", "sea_surface_temperature_c",
        )
    )


def _archive(m: SurfModel, name: str, database: str | None) -> DataFrame:
    return archive(m.spark, database, name) if database else backfill_archive(m.raw, name).table


def historical_conditions(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Backfilled weather and marine archives joined hour by hour with spot attributes.

    ``database`` names stored archives (see ``archives.py``), which are read as
    they are; without one, the landed payloads are decoded.
    """
    m = SurfModel(spark, data_dir)
    return historical_conditions_of(_archive(m, "weather_archive", database), _archive(m, "marine_archive", database), m.profiles)


PERCENTILES = [0.25, 0.5, 0.75, 0.9]


def period_percentiles(marine_archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Swell-period quartiles and 90th percentile per spot.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``1 / accuracy`` of the count (0.01 % by default), computed with a
    mergeable sketch per spot, so a spot's values are never gathered in one
    place.  NULL and NaN periods are ignored.
    """
    p = F.col("swell_wave_period")
    vals = marine_archive.where(p.isNotNull() & ~F.isnan(p))
    agg = vals.groupBy("spot_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(p, PERCENTILES, accuracy).alias("q"),
    )
    return agg.select(
        "spot_id", "n",
        F.col("q")[0].alias("period_p25_s"),
        F.col("q")[1].alias("period_median_s"),
        F.col("q")[2].alias("period_p75_s"),
        F.col("q")[3].alias("period_p90_s"),
    )


def archive_period_percentiles(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Per-spot swell-period percentiles from the backfilled marine archive, stored or decoded as above."""
    return period_percentiles(_archive(SurfModel(spark, data_dir), "marine_archive", database))
