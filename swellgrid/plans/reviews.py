"""Reviews for the people who keep the forecast running.

What the loads refused, what keeps a day out of the published forecast, how
far the marine feed is from the buoys, and how a spot's new tide station
compares with its old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import hour_start
from ..operators import conditions as cond
from ..operators import scoring, tides
from ..session import prepare_session
from ..sources import buoys
from ..sources.tables import RawTables
from . import ingest, registry
from .publish import publish
from .surf import HOUR_KEY, SurfModel

#: Fill value of the buoy export.
BUOY_FILL = 9999.0

#: Measure -> column of the buoy pivot and of the marine feed.
COMPARED = {
    "wave_height": ("significant_wave_height_m", "wave_height"),
    "peak_period": ("peak_wave_period_s", "wave_peak_period"),
    "direction": ("mean_wave_direction_deg", "wave_direction"),
    "water_temperature": ("sea_surface_temperature_c", "sea_surface_temperature"),
}

FEED_MEASURES = [
    "wind_speed_kmh", "wind_direction_deg", "wind_gusts_kmh", "wave_height_m", "wave_period_s", "wave_direction_deg",
    "swell_height_m", "swell_period_s", "swell_direction_deg", "sea_surface_temperature_c",
]


# -- refused items ------------------------------------------------------------

def _refused(df: DataFrame, source: str, item_key: str, reason: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(item_key).alias("item_key"), F.lit(reason).alias("reason"))


def refused_payloads(batch: DataFrame) -> DataFrame:
    """Landed items that failed, or that passed with a time or a spot id that can't be read."""
    passed = F.col("reason").isNull()
    no_spot = (F.col("provider") != "tide_timeline") & F.col("item_key").try_cast("bigint").isNull()
    reasons = F.array(
        F.col("reason"),
        F.when(F.col("unreadable_time"), F.lit("unreadable_time")),
        F.when(passed & no_spot, F.lit("unreadable_key")),
    )
    return ingest.latest_statuses(batch).select(
        F.col("provider").alias("source"), "item_key", F.explode(F.array_compact(reasons)).alias("reason"))


def refused_items_of(raw: RawTables) -> DataFrame:
    """One row for everything that a load refused and each reason for it."""
    catalogs = raw.feed_payloads.where("provider = 'station_catalog'").select("item_key", F.col("item_key").try_cast("bigint").alias("spot_id"))
    _registry, without_station = registry.refresh_registry(raw)
    platforms = buoys.resolve_names(raw.buoy_platforms.withColumnRenamed("spot_name", "name"), raw.surf_spots)
    readings = buoys.configured_readings(raw.buoy_readings, platforms)
    events = buoys.resolve_names(raw.heat_pages.select("event_id", F.col("spot_name").alias("name")).distinct(), raw.surf_spots)
    parts = [
        _refused(catalogs.join(without_station, "spot_id"), "station_catalog", "item_key", "no_licensed_station"),
        _refused(platforms.where(~F.col("matched")), "buoy", "platform_id", "unknown_spot"),
        _refused(readings.where(F.col("observation_time").isNull()), "buoy", "platform_id", "unreadable_time"),
        _refused(events.where(~F.col("matched")), "event", "event_id", "unknown_spot"),
    ]
    refused = refused_payloads(raw.feed_payloads)
    for part in parts:
        refused = refused.unionByName(part)
    return refused.distinct()


def refused_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that the loads refused, with the reason, so that it can be repaired.

    The list is written, and beside it the status of the run: failed if anything is listed.
    """
    prepare_session(spark)
    refused = publish(spark, refused_items_of(RawTables(spark, data_dir)), "refused_items")
    publish(spark, refused.agg(F.when(F.count("*") > 0, F.lit("failed")).otherwise(F.lit("ok")).alias("run_status")), "refused_items-status")
    return refused


# -- readiness of days --------------------------------------------------------

def _hour_faults(m: SurfModel) -> DataFrame:
    """Gaps of every aligned hour: in the feeds, in the tides and in the scores."""
    has_parameters = m.raw.spot_thresholds.select("spot_id", *scoring.THRESHOLD_COLUMNS, F.lit(True).alias("has_parameters"))
    hours = cond.with_tides(m.aligned, m.station_tides_written).join(has_parameters, "spot_id", "left")
    scored = scoring.with_scores(tides.with_tide_bounds(hours, m.turning_points))
    missing = lambda columns: F.exists(F.array(*(F.col(c).isNull() for c in columns)), lambda x: x)
    return scored.select(
        *HOUR_KEY, missing(FEED_MEASURES).alias("feed_gap"), missing(["water_level_m", "tide_rate_m_per_hour"]).alias("tide_gap"),
        missing(["has_parameters", "surf_index", "size_index"]).alias("unscored"),
    )


def publish_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeps each day of a spot out of the published forecast, over all dates.

    An expected hour counts once for each kind of fault that it has.  A day is
    ready when it has expected hours, none of them has a fault, and its
    sunrise and sunset are known.
    """
    m = SurfModel(spark, data_dir)
    faults = ["feed_gap", "tide_gap", "unscored"]
    found = m.expected_hours.join(_hour_faults(m).withColumn("aligned", F.lit(True)), HOUR_KEY, "left")
    hours = found.groupBy("spot_id", "local_date", "observation_time").agg(F.max("aligned").alias("aligned"), *(F.max(c).alias(c) for c in faults))
    counts = hours.groupBy("spot_id", "local_date").agg(
        F.count("*").alias("expected_hours"), F.count_if(F.col("aligned").isNull()).alias("missing_hours"),
        *(F.count_if(c).alias(f"{c}_hours" if c != "unscored" else "unscored_hours") for c in faults))
    sun = F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()
    days = m.raw.daylight_days.join(m.raw.surf_spots.select("spot_id"), "spot_id", "left_semi").groupBy(
        "spot_id", F.col("observation_date").alias("local_date")).agg(F.min(sun).alias("sun_known"))
    columns = ["missing_hours", "feed_gap_hours", "tide_gap_hours", "unscored_hours"]
    rows = days.join(counts, ["spot_id", "local_date"], "left").fillna(0, ["expected_hours", *columns])
    ready = F.col("sun_known") & (F.col("expected_hours") > 0) & (sum(F.col(c) for c in columns) == 0)
    return rows.select("spot_id", "local_date", "expected_hours", *columns, ready.alias("ready"))


# -- buoys and stations -------------------------------------------------------

def buoy_pairs(pivot: DataFrame, marine: DataFrame) -> DataFrame:
    """Values of buoys and of the marine feed side by side, by spot, platform, hour and measure.

    A buoy row is compared with its spot's feed at its hour.  Missing, NaN and
    fill values make no pair.
    """
    values = F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(f"b.{buoy}").alias("buoy"), F.col(f"m.{feed}").alias("feed"))
        for name, (buoy, feed) in COMPARED.items()))
    at = hour_start(F.col("b.observation_time"))
    pairs = pivot.alias("b").join(marine.alias("m"), (F.col("b.spot_id") == F.col("m.spot_id")) & (at == F.col("m.observation_time")))
    usable = ~F.isnan("buoy") & ~F.isnan("feed") & (F.col("buoy") != BUOY_FILL) & F.col("buoy").isNotNull() & F.col("feed").isNotNull()
    return pairs.select("b.spot_id", "b.platform_id", "m.observation_time", F.inline(values)).where(usable)


def marine_errors(pivot: DataFrame, marine: DataFrame) -> DataFrame:
    """Errors of the marine feed against buoys, by spot, platform and measure.

    Directions differ by the shorter way round, from above -180 to 180.
    """
    apart = F.col("feed") - F.col("buoy")
    turned = F.pmod(apart, F.lit(360.0))
    error = F.when(F.col("measure") != "direction", apart).when(turned > 180, turned - 360).otherwise(turned)
    return buoy_pairs(pivot, marine).withColumn("error", error).groupBy(
        "spot_id", "platform_id", "measure").agg(
        F.count("*").alias("n_pairs"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error"))


def buoy_marine_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the marine feed was from the buoys at each spot."""
    prepare_session(spark)
    raw = RawTables(spark, data_dir)
    return marine_errors(buoys.buoy_pivot(registry.load_buoys(raw).rows), raw.marine_hourly)


def compare_stations(stations: DataFrame, hourly: DataFrame, samples: DataFrame) -> DataFrame:
    """Each retired station of a spot against each active one.

    ``hourly`` is the hourly reduction of ``samples`` and is read twice, so it
    should be a written table.  Levels are compared as stored.

    A small file can hold very many hours, so its size must not have the levels
    copied into every task: the pairs are written, and so are known to be the
    smaller side, and the second join sorts both.
    """
    def side(name: str, active: bool) -> DataFrame:
        return stations.where(F.col("is_active") == active).select("spot_id", *(
            F.col(c).alias(f"{name}_{c}") for c in ("tide_station_id", "commercial_use", "chart_datum", "distance_to_spot_km")))

    pairs = publish(stations.sparkSession, side("old", False).join(side("new", True), "spot_id"), "station-pairs")
    units = samples.select("tide_station_id", "units").distinct().groupBy("tide_station_id").agg(F.min("units").alias("least"), F.max("units").alias("greatest"))
    levels = hourly.where(F.col("water_level_m").isNotNull() & ~F.isnan("water_level_m"))
    ids = ["old_tide_station_id", "new_tide_station_id"]

    def of(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("tide_station_id").alias(f"{name}_tide_station_id"), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    old = pairs.select(*ids).join(of(levels, "old", "observation_time", "water_level_m"), ids[0])
    both = old.withColumnRenamed("old_observation_time", "new_observation_time").join(
        of(levels, "new", "observation_time", "water_level_m").hint("merge"), [ids[1], "new_observation_time"])
    offset = F.col("new_water_level_m") - F.col("old_water_level_m")
    offsets = both.groupBy(*ids).agg(
        F.count("*").alias("shared_hours"), F.avg(offset).alias("mean_offset_m"), F.min(offset).alias("min_offset_m"), F.max(offset).alias("max_offset_m"))
    for name, i in zip(("old", "new"), ids):
        pairs = pairs.join(of(units, name, "least", "greatest"), i, "left")
    one_unit = (F.col("old_least") == F.col("new_greatest")) & (F.col("new_least") == F.col("old_greatest")) & (F.col("old_least") == F.col("old_greatest"))
    known = F.col("old_least").isNotNull() & F.col("new_least").isNotNull()
    return pairs.join(offsets, ids, "left").select(
        "spot_id", F.col(ids[0]).alias("old_station_id"), F.col(ids[1]).alias("new_station_id"),
        F.coalesce("new_commercial_use", F.lit(False)).alias("licensed"),
        (F.col("old_chart_datum") == F.col("new_chart_datum")).alias("same_datum"),
        F.when(known, one_unit).alias("same_units"),
        (F.col("new_distance_to_spot_km") - F.col("old_distance_to_spot_km")).alias("distance_change_km"),
        F.coalesce("shared_hours", F.lit(0)).cast("long").alias("shared_hours"), "mean_offset_m", "min_offset_m", "max_offset_m",
    )


def station_handover_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence, datum, units, distance and level offset of each retired tide station and its spot's active one."""
    prepare_session(spark)
    raw = RawTables(spark, data_dir)
    hourly = publish(spark, tides.hourly_tides(raw.tide_samples), "hourly_tides")
    return compare_stations(raw.tide_stations, hourly, raw.tide_samples)
