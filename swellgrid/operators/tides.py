"""Tide series: hourly reduction, station validity, rate, phase, turning
points and the two-way as-of bounds.

Raw samples are reduced to one row per station and UTC hour with a grouped
``min_by``, which Spark aggregates partially before the shuffle; a gauge
that samples every few seconds therefore ships at most one row per hour per
input partition.  Everything after the reduction is hourly and bounded by
calendar time per spot.

The as-of bounds are computed in place with one running window instead of
an inequality join: turning points are a subset of the hourly rows, so the
latest turning point at or before an hour is a running ``last`` in time
order, and the earliest strictly after it is that turn's successor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import hour_start

RATE_THRESHOLD = 0.01


def hourly_tides(samples: DataFrame) -> DataFrame:
    """One row per station and truncated hour: the earliest sample's values.

    Ties on time go to the smaller id.  The sample's level (even NULL), datum
    and units are kept; ``observation_time`` becomes the hour start.
    """
    picked = samples.groupBy(
        "tide_station_id", hour_start(F.col("observation_time")).alias("hour")
    ).agg(
        F.min_by(
            F.struct("water_level_m", "datum", "units"),
            F.struct("observation_time", "id"),
        ).alias("s")
    )
    return picked.select(
        "tide_station_id",
        F.col("hour").alias("observation_time"),
        F.col("s.water_level_m").alias("water_level_m"),
        F.col("s.datum").alias("datum"),
        F.col("s.units").alias("units"),
    )


def tide_phase(rate: Column) -> Column:
    return (
        F.when(rate.isNull(), F.lit("UNKNOWN"))
        .when(rate > RATE_THRESHOLD, F.lit("RISING"))
        .when(rate < -RATE_THRESHOLD, F.lit("FALLING"))
        .otherwise(F.lit("STABLE"))
    )


def station_tide_hours(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly tide rows given to each spot through its stations' validity windows.

    A row belongs to a registry row of its station when ``valid_from`` is
    NULL or at most the hour and ``valid_to`` is NULL or after it; activity
    is ignored.  The rate is this level minus the previous row's level for
    the same spot and station when that row is exactly one hour earlier.
    The registry is small; the planner broadcasts it when its measured size
    allows and falls back to a shuffled join otherwise.  The station window's
    ``valid_from`` is kept so overlapping stations can be ranked.
    """
    st = stations.select(
        F.col("tide_station_id").alias("_sid"), "spot_id", "valid_from", "valid_to"
    )
    h = hourly.alias("h")
    joined = h.join(
        st,
        (F.col("h.tide_station_id") == F.col("_sid"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("h.observation_time")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("h.observation_time"))),
        "inner",
    ).select(
        "spot_id", "h.tide_station_id", "h.observation_time", "h.water_level_m", "valid_from"
    )
    w = Window.partitionBy("spot_id", "tide_station_id").orderBy("observation_time")
    prev_time = F.lag("observation_time").over(w)
    prev_level = F.lag("water_level_m").over(w)
    one_hour_earlier = prev_time == F.col("observation_time") - F.expr("INTERVAL 1 HOUR")
    rate = F.when(one_hour_earlier, F.col("water_level_m") - prev_level)
    rated = joined.repartition("spot_id").withColumn("tide_rate_m_per_hour", rate)
    return rated.withColumn("tide_phase", tide_phase(F.col("tide_rate_m_per_hour")))


def _trend(rate: Column, level: Column) -> Column:
    return (
        F.when(level.isNull(), F.lit(None).cast("int"))
        .when(rate > RATE_THRESHOLD, F.lit(1))
        .when(rate < -RATE_THRESHOLD, F.lit(-1))
    )


def turning_points(tide_rows: DataFrame) -> DataFrame:
    """Turning points of each spot's tide series.

    ``tide_rows`` are station rows (spot, station, time, level, rate), for
    instance those of :func:`station_tide_hours` at the spot's aligned hours.
    Trending rows have ``|rate| > 0.01``; a trending row is a turning point
    when the next trending row of the spot, in time order across station
    changes and gaps, has the opposite sign.  One row per spot and time.
    """
    trend = _trend(F.col("tide_rate_m_per_hour"), F.col("water_level_m"))
    trending = tide_rows.select(
        "spot_id", "tide_station_id", "observation_time", "water_level_m", trend.alias("_trend")
    ).where(F.col("_trend").isNotNull())
    w = Window.partitionBy("spot_id").orderBy("observation_time", "tide_station_id")
    turns = trending.withColumn("_next", F.lead("_trend").over(w)).where(
        F.col("_trend") * F.col("_next") == -1
    )
    return turns.groupBy("spot_id", F.col("observation_time").alias("turning_time")).agg(
        F.min_by("water_level_m", "tide_station_id").alias("turning_level")
    )


def with_tide_bounds(hours: DataFrame, turns: DataFrame) -> DataFrame:
    """Latest turning point at or before each hour and earliest strictly after.

    Each turning point first gets its successor (a ``lead`` over the small
    turning-point table).  The turns are a subset of the hours, so they are
    attached by key, and one running ``last`` in ascending time gives every
    hour its previous turn together with that turn's successor, which is the
    earliest turn after the hour.  Hours before a spot's first turn take the
    first turn as their next bound.  Adds ``prev_turning_time``,
    ``prev_turning_level``, ``next_turning_time`` and ``next_turning_level``;
    NULL where no such point exists.
    """
    by_time = Window.partitionBy("spot_id").orderBy("turning_time")
    linked = turns.select(
        "spot_id",
        F.col("turning_time").alias("observation_time"),
        F.struct(
            F.col("turning_time").alias("t"),
            F.col("turning_level").alias("level"),
            F.lead("turning_time").over(by_time).alias("next_t"),
            F.lead("turning_level").over(by_time).alias("next_level"),
        ).alias("_turn"),
    )
    order = F.unix_micros(F.col("observation_time"))
    spot = Window.partitionBy("spot_id").orderBy(order)
    upto_now = spot.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole_spot = spot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounded = hours.join(linked, ["spot_id", "observation_time"], "left").withColumns(
        {
            "_prev": F.last("_turn", ignorenulls=True).over(upto_now),
            "_first": F.first("_turn", ignorenulls=True).over(whole_spot),
        }
    )
    before_first = F.col("_prev").isNull()
    return bounded.withColumns(
        {
            "prev_turning_time": F.col("_prev.t"),
            "prev_turning_level": F.col("_prev.level"),
            "next_turning_time": F.when(before_first, F.col("_first.t")).otherwise(F.col("_prev.next_t")),
            "next_turning_level": F.when(before_first, F.col("_first.level")).otherwise(
                F.col("_prev.next_level")
            ),
        }
    ).drop("_turn", "_prev", "_first")


def one_row_per_spot_hour(station_rows: DataFrame) -> DataFrame:
    """One tide row per spot and hour where station windows overlap.

    The station whose window opened last wins (it is the one taking over),
    ties to the smaller station id.
    """
    w = Window.partitionBy("spot_id", "observation_time").orderBy(
        F.col("valid_from").desc_nulls_last(), "tide_station_id"
    )
    return station_rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
