"""Tasks and broadcasts stay small, however well a table is compressed."""

import re

import pytest

from swellgrid.operators import tides
from swellgrid.plans import reviews
from swellgrid.plans.publish import publish
from swellgrid.sources import buoys
from swellgrid.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_platforms_are_sent_to_the_readings(spark, sf001):
    raw = RawTables(spark, sf001)
    platforms = buoys.resolve_names(raw.buoy_platforms.withColumnRenamed("spot_name", "name"), raw.surf_spots).where("matched")
    unmeasured = spark.createDataFrame(platforms.collect(), platforms.schema)
    plan = _plan(buoys.configured_readings(raw.buoy_readings, unmeasured))
    assert re.search(r"BroadcastHashJoin \[platform_id#\d+\], \[platform_id#\d+\], Inner, BuildRight", plan)


def test_tide_levels_are_not_broadcast(spark, sf001):
    raw = RawTables(spark, sf001)
    hourly = publish(spark, tides.hourly_tides(raw.tide_samples), "hourly_tides")
    assert "SortMergeJoin [new_tide_station_id" in _plan(reviews.compare_stations(raw.tide_stations, hourly, raw.tide_samples))
