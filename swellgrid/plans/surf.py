"""The surf model: raw feeds -> conditions -> scored hours -> published marts.

:class:`SurfModel` wires the operators into one lazy logical plan per
output.  Nothing is computed until an action runs, so Catalyst prunes every
column an output does not need (a single score never reads the daylight
table, for instance) and pushes filters into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import local_midnight
from ..operators import conditions as cond
from ..operators import scoring, tides
from ..session import prepare_session
from ..sources import staging
from ..sources.tables import RawTables

DEFAULT_AS_OF = "2026-11-07"

REQUIRED_MEASURES = [
    "first_light", "last_light", "sunrise", "sunset",
    "wave_height_m", "wave_period_s", "wave_direction_deg",
    "swell_height_m", "swell_period_s", "swell_direction_deg",
    "wind_speed_kmh", "wind_gusts_kmh", "wind_direction_deg",
    "sea_surface_temperature_c", "water_level_m", "tide_rate_m_per_hour",
]

REQUIRED_SCORES = [
    "wind_speed_index", "wind_direction_index", "wind_index",
    "swell_height_index", "swell_period_index", "calculated_swell_direction_index",
    "size_index", "swell_index", "tide_position", "tide_index", "surf_index",
]

HOUR_KEY = ["spot_id", "observation_time"]

SCORED_HOUR_COLUMNS = cond.CONDITION_COLUMNS + scoring.PARAMETER_COLUMNS + scoring.SCORE_COLUMNS


def as_of_instant(as_of: str | dt.date) -> F.Column:
    """UTC midnight that starts the publish week."""
    return F.lit(str(as_of)).cast("date").cast("timestamp")


def in_publish_week(df: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Rows of the seven days from ``as_of``."""
    start = as_of_instant(as_of)
    time = F.col("observation_time")
    return df.where((time >= start) & (time < start + F.expr("INTERVAL 7 DAYS")))


class SurfModel:
    """Lazy DataFrames of the surf model over one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: str | dt.date = DEFAULT_AS_OF,
        raw: RawTables | None = None,
    ):
        prepare_session(spark)
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, data_dir)
        self.as_of = as_of

    # -- inputs -------------------------------------------------------------
    @cached_property
    def profiles(self) -> DataFrame:
        return staging.spot_profiles(self.raw.surf_spots)

    @cached_property
    def geometry(self) -> DataFrame:
        return cond.spot_geometry(self.profiles)

    @cached_property
    def weather(self) -> DataFrame:
        return staging.stage_weather(self.raw.weather_hourly)

    @cached_property
    def marine(self) -> DataFrame:
        return staging.stage_marine(self.raw.marine_hourly)

    @cached_property
    def hourly_tides(self) -> DataFrame:
        return tides.hourly_tides(self.raw.tide_samples)

    @cached_property
    def station_tides(self) -> DataFrame:
        return tides.station_tide_hours(self.hourly_tides, self.raw.tide_stations)

    @cached_property
    def station_tides_written(self) -> DataFrame:
        """Hourly station tides written once for the two model branches.

        The conditions take one tide row per hour and the turning points take
        every station row; written once, the raw samples (the largest table)
        are scanned and reduced a single time for both.
        """
        from .publish import publish

        return publish(self.spark, self.station_tides, "station_tide_hours")

    # -- conditions ---------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        """Aligned hours with wind relation, swell alignment and local time."""
        df = cond.align_feeds(self.geometry, self.weather, self.marine)
        return cond.with_local_time(cond.with_swell_alignment(cond.with_wind_relation(df)))

    @cached_property
    def aligned_tide_rows(self) -> DataFrame:
        """Station tide rows at the spot's aligned hours, every station kept."""
        keys = self.aligned.select("spot_id", "observation_time")
        return self.station_tides_written.join(keys, ["spot_id", "observation_time"], "left_semi")

    @cached_property
    def turning_points(self) -> DataFrame:
        return tides.turning_points(self.aligned_tide_rows)

    @cached_property
    def conditions_with_geometry(self) -> DataFrame:
        """Conditions plus window geometry, on the written station tides that
        the turning points also read."""
        return cond.surf_conditions(
            self.geometry, self.weather, self.marine, self.station_tides_written,
            self.raw.daylight_days, keep_geometry=True,
        )

    @cached_property
    def conditions(self) -> DataFrame:
        """The conditions model on its own, in one plan with no written step."""
        return cond.surf_conditions(
            self.geometry, self.weather, self.marine, self.station_tides, self.raw.daylight_days
        )

    # -- scoring ------------------------------------------------------------
    def directions_scored(self, df: DataFrame) -> DataFrame:
        return scoring.with_direction_scores(df)

    @cached_property
    def parametrised(self) -> DataFrame:
        return scoring.attach_parameters(
            self.conditions_with_geometry, self.raw.spot_thresholds, self.profiles
        )

    @cached_property
    def scored_hours(self) -> DataFrame:
        """Every conditions hour of a spot with parameters, with all scores."""
        return scoring.with_last_reliable_tide(self.scored_with_inputs).select(*SCORED_HOUR_COLUMNS)

    @cached_property
    def scored_with_inputs(self) -> DataFrame:
        """Scored hours that still carry what the scores were computed from."""
        return scoring.with_scores(tides.with_tide_bounds(self.parametrised, self.turning_points))

    @cached_property
    def week_tide_history(self) -> DataFrame:
        """What the hours of the publish week take from the tides of all history.

        Turning points before and after an hour, and the spot's last hour with
        a tide score, may lie outside the week.  Only times, levels and tide
        scores are read for them; one row per spot and hour.
        """
        hours = cond.with_tides(self.aligned.select(*HOUR_KEY), self.station_tides_written)
        hours = scoring.attach_parameters(hours, self.raw.spot_thresholds, self.profiles)
        hours = scoring.with_tide_scores(tides.with_tide_bounds(hours, self.turning_points))
        week = in_publish_week(scoring.with_last_reliable_tide(hours), self.as_of)
        return week.select(*HOUR_KEY, *scoring.TIDE_HISTORY_COLUMNS).distinct()

    @cached_property
    def week_scored_hours(self) -> DataFrame:
        """The rows of :attr:`scored_hours` in the publish week; only these are scored."""
        weather, marine, station_tides = (
            in_publish_week(df, self.as_of) for df in (self.weather, self.marine, self.station_tides_written)
        )
        df = cond.surf_conditions(
            self.geometry, weather, marine, station_tides, self.raw.daylight_days, keep_geometry=True
        )
        df = scoring.attach_parameters(df, self.raw.spot_thresholds, self.profiles)
        df = df.join(self.week_tide_history, HOUR_KEY, "left")
        return scoring.with_scores(df).select(*SCORED_HOUR_COLUMNS)

    @cached_property
    def week_scored_hours_written(self) -> DataFrame:
        """The week's scored hours written once in the session's checkpoint folder.

        The gate and the published table both read them; writing them once
        computes the model a single time and cuts the lineage, so a lost
        executor re-reads the written files instead of the raw feeds.
        """
        from .publish import publish

        return publish(self.spark, self.week_scored_hours, "scored_hours")

    # -- gate and marts -----------------------------------------------------
    @cached_property
    def expected_hours(self) -> DataFrame:
        return expected_hours(self.raw.daylight_days, self.raw.surf_spots)

    @cached_property
    def complete_days(self) -> DataFrame:
        return complete_days(self.expected_hours, self.week_scored_hours_written, self.as_of)

    @cached_property
    def hourly_mart(self) -> DataFrame:
        return hourly_mart(self.week_scored_hours_written, self.complete_days)

    @cached_property
    def daily_mart(self) -> DataFrame:
        return daily_mart(self.hourly_mart)


def expected_hours(daylight: DataFrame, spots: DataFrame) -> DataFrame:
    """UTC hours from local midnight, kept between first and last light.

    The hourly series runs from the local midnight that starts the date to
    one hour before the next local midnight (23, 24 or 25 steps).  In a zone
    with a half-hour offset the instants fall on half hours and so never meet
    an hourly feed row.  Repeated daylight rows collapse.
    """
    d = daylight.where(F.col("first_light").isNotNull() & F.col("last_light").isNotNull()).select(
        "spot_id", "observation_date", "first_light", "last_light"
    )
    s = spots.select("spot_id", "timezone")
    start = local_midnight(F.col("observation_date"), F.col("timezone"))
    end = local_midnight(F.date_add(F.col("observation_date"), 1), F.col("timezone"))
    hours = d.join(s, "spot_id", "inner").select(
        "spot_id",
        F.col("observation_date").alias("local_date"),
        "first_light",
        "last_light",
        F.explode(
            F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
        ).alias("observation_time"),
    )
    return (
        hours.where(
            (F.col("observation_time") >= F.col("first_light"))
            & (F.col("observation_time") <= F.col("last_light"))
        )
        .select("spot_id", "local_date", "observation_time")
        .distinct()
    )


def complete_days(expected: DataFrame, scored: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Spot-days whose every expected lit hour is present and fully scored.

    An hour passes when it lies in ``[as_of, as_of + 7 days)``, has the
    expected local date, all required measures and scores non-NULL and a
    known tide phase.  A day also needs at least one surfable-light hour.
    """
    start = as_of_instant(as_of)
    end = start + F.expr("INTERVAL 7 DAYS")
    ok = (
        (F.col("c.observation_time") >= start)
        & (F.col("c.observation_time") < end)
        & (F.col("c.local_date") == F.col("e.local_date"))
        & (F.col("c.tide_phase") != "UNKNOWN")
    )
    for c in REQUIRED_MEASURES + REQUIRED_SCORES:
        ok = ok & F.col(f"c.{c}").isNotNull()
    c = scored.select(
        "spot_id", "observation_time", "local_date", "tide_phase", "is_surfable_light",
        *REQUIRED_MEASURES, *REQUIRED_SCORES,
    ).alias("c")
    e = expected.alias("e")
    joined = e.join(
        c,
        (F.col("e.spot_id") == F.col("c.spot_id"))
        & (F.col("e.observation_time") == F.col("c.observation_time")),
        "left",
    )
    days = joined.groupBy(F.col("e.spot_id").alias("spot_id"), F.col("e.local_date").alias("local_date")).agg(
        F.min(F.coalesce(ok, F.lit(False)).cast("int")).alias("_all_ok"),
        F.count_if(F.coalesce(F.col("c.is_surfable_light"), F.lit(False))).alias("_lit"),
    )
    return days.where((F.col("_all_ok") == 1) & (F.col("_lit") > 0)).select("spot_id", "local_date")


def hourly_mart(scored: DataFrame, complete: DataFrame) -> DataFrame:
    """Surfable-light hours of complete days, with every condition and score."""
    return scored.join(complete, ["spot_id", "local_date"], "left_semi").where(
        F.col("is_surfable_light")
    ).select(*SCORED_HOUR_COLUMNS)


DAILY_COLUMNS = [
    "spot_id", "spot_name", "timezone", "local_date", "forecast_date",
    "surf_index_avg", "swell_index_avg", "wind_index_avg", "tide_index_avg",
    "surf_index_min", "surf_index_max", "scored_hours",
    "excellent_hours", "very_good_hours", "good_hours", "poor_hours", "fair_hours",
    "best_hour", "best_surf_index",
    "avg_wave_height_m", "avg_swell_height_m", "avg_swell_period_s", "avg_wind_speed_kmh",
    "avg_tide_level_m", "surf_quality_band",
]


def best_hour_key() -> F.Column:
    """Ordering of hours within a day: highest index first, NULLs last, then
    earliest local time."""
    return F.struct(
        F.col("surf_index").isNull(), -F.col("surf_index"), F.col("local_observation_time")
    )


def daily_mart(hourly: DataFrame) -> DataFrame:
    """One row per spot and local date of the hourly mart.

    The best hour is the ``min_by`` of the hour ordering, an aggregate that
    Spark combines map-side, so no window or second shuffle is needed.
    """
    from ..functions.curves import quality_band

    lit_hours = hourly.where(F.col("is_surfable_light"))
    band = F.col("surf_quality_band")
    agg = lit_hours.groupBy("spot_id", "spot_name", "timezone", "local_date").agg(
        F.avg("surf_index").alias("surf_index_avg"),
        F.avg("swell_index").alias("swell_index_avg"),
        F.avg("wind_index").alias("wind_index_avg"),
        F.avg("tide_index").alias("tide_index_avg"),
        F.min("surf_index").alias("surf_index_min"),
        F.max("surf_index").alias("surf_index_max"),
        F.count("surf_index").alias("scored_hours"),
        F.count_if(band == "EXCELLENT").alias("excellent_hours"),
        F.count_if(band == "VERY_GOOD").alias("very_good_hours"),
        F.count_if(band == "GOOD").alias("good_hours"),
        F.count_if(band == "POOR").alias("poor_hours"),
        F.count_if(band == "FAIR").alias("fair_hours"),
        F.min_by(F.struct("local_observation_time", "surf_index"), best_hour_key()).alias("_best"),
        F.avg("wave_height_m").alias("avg_wave_height_m"),
        F.avg("swell_height_m").alias("avg_swell_height_m"),
        F.avg("swell_period_s").alias("avg_swell_period_s"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.avg("water_level_m").alias("avg_tide_level_m"),
    )
    return (
        agg.withColumn("forecast_date", F.col("local_date"))
        .withColumn("best_hour", F.col("_best.local_observation_time"))
        .withColumn("best_surf_index", F.col("_best.surf_index"))
        .withColumn(
            "surf_quality_band",
            quality_band(
                F.col("surf_index_avg"), F.col("swell_index_avg"), F.col("wind_index_avg"),
                F.col("tide_index_avg"),
            ),
        )
        .select(*DAILY_COLUMNS)
    )
