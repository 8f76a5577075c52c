"""Outages of the hourly feeds, so that missing hours can be fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import hour_start
from ..session import prepare_session
from ..sources.tables import RawTables

def _hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def _next_hour_start(time: Column) -> Column:
    """The first full hour at or after a time."""
    floor = hour_start(time)
    return F.when(floor == time, floor).otherwise(floor + _hour())


def outages(present: DataFrame, items: DataFrame) -> DataFrame:
    """Longest possible runs of hours that an item lacks, one row each.

    ``present`` has the hours with data by ``item_key``, once each; ``items``
    has every item with the hours it should cover, from ``first`` up to before
    ``after``.  Gaps show between an item's neighbouring hours, so the hours
    that are missing are never spelled out.
    """
    inside = present.join(items, "item_key").where((F.col("hour") >= F.col("first")) & (F.col("hour") < F.col("after")))
    ends = items.where("first < after").withColumn("hour", F.col("after"))
    earlier = F.lag("hour").over(Window.partitionBy("item_key").orderBy("hour"))
    gaps = inside.select("item_key", "hour", "first").unionByName(ends.select("item_key", "hour", "first")).withColumn(
        "start_time", F.coalesce(earlier + _hour(), F.col("first")))
    hours = ((F.unix_timestamp("hour") - F.unix_timestamp("start_time")) / 3600).cast("long")
    return gaps.where(F.col("hour") > F.col("start_time")).select("item_key", "start_time", F.col("hour").alias("end_time"), hours.alias("hours"))


def feed_outages_of(raw: RawTables) -> DataFrame:
    """Outages of the weather, marine and tide feeds, each between its table's first and last hour."""
    spots = raw.surf_spots.select(F.col("spot_id").cast("string").alias("item_key"), F.lit(None).cast("timestamp").alias("opened"), F.lit(None).cast("timestamp").alias("closed"))
    stations = raw.tide_stations.select(F.col("tide_station_id").alias("item_key"), F.col("valid_from").alias("opened"), F.col("valid_to").alias("closed"))
    feeds = (("weather", raw.weather_hourly, "spot_id", spots), ("marine", raw.marine_hourly, "spot_id", spots), ("tide", raw.tide_samples, "tide_station_id", stations))
    found = None
    for feed, table, item, items in feeds:
        ends = table.agg(*(F.unix_timestamp(hour_start(end("observation_time"))) for end in (F.min, F.max))).first()
        from_hour, to_hour = (F.timestamp_seconds(F.lit(end).cast("long")) for end in ends)
        present = table.where(F.col(item).isNotNull() & F.col("observation_time").isNotNull()).select(
            F.col(item).cast("string").alias("item_key"), hour_start(F.col("observation_time")).alias("hour")).distinct()
        covered = items.distinct().select(
            "item_key", F.greatest(from_hour, _next_hour_start(F.col("opened"))).alias("first"),
            F.least(to_hour + _hour(), _next_hour_start(F.col("closed"))).alias("after"))
        part = outages(present, covered if ends[0] is not None else covered.limit(0)).select(F.lit(feed).alias("feed"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of the weather, marine and tide feeds as one time range."""
    prepare_session(spark)
    return feed_outages_of(RawTables(spark, data_dir))
