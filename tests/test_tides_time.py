"""Tide cycle, local time, clock changes and the expected-hour spine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swellgrid.functions import curves
from swellgrid.functions.timefns import local_wall_time
from swellgrid.operators import tides
from swellgrid.plans.registry import in_run_window
from swellgrid.plans.surf import expected_hours

T0 = dt.datetime(2026, 11, 8, 0, 0, 0)
LEVELS = [1.0, 1.5, 2.0, 2.005, 1.5, 1.0, 0.5, 1.0]


@pytest.fixture()
def cycle(spark):
    # Samples a few seconds past each hour, plus a later sample that must lose.
    samples = [
        (i * 10 + 1, "src/ST-1", T0 + dt.timedelta(hours=h, seconds=7), lvl, "LAT", "m", T0)
        for i, (h, lvl) in enumerate(zip(range(8), LEVELS))
    ] + [(999, "src/ST-1", T0 + dt.timedelta(hours=3, minutes=59), 9.9, "LAT", "m", T0)]
    s = spark.createDataFrame(
        samples,
        "id BIGINT, tide_station_id STRING, observation_time TIMESTAMP, water_level_m DOUBLE, "
        "datum STRING, units STRING, ingested_at TIMESTAMP",
    )
    st = spark.createDataFrame(
        [("src/ST-1", 1, None, None)],
        "tide_station_id STRING, spot_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP",
    )
    return tides.station_tide_hours(tides.hourly_tides(s), st)


def test_phases(cycle):
    got = [r["tide_phase"] for r in cycle.orderBy("observation_time").collect()]
    assert got == ["UNKNOWN", "RISING", "RISING", "STABLE", "FALLING", "FALLING", "FALLING", "RISING"]


def test_turning_points_and_positions(cycle):
    turns = tides.turning_points(cycle)
    assert [r["turning_time"] for r in turns.orderBy("turning_time").collect()] == [
        T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=6)
    ]
    hours = cycle.select("spot_id", "observation_time", "water_level_m")
    bounded = tides.with_tide_bounds(hours, turns)
    pos = curves.tide_position(F.col("water_level_m"), F.col("prev_turning_level"), F.col("next_turning_level"))
    got = [r[0] for r in bounded.orderBy("observation_time").select(pos).collect()]
    assert got[:2] == [None, None] and got[6:] == [None, None]
    assert got[2:6] == pytest.approx([1.0, 1.0, 2 / 3, 1 / 3])


def test_validity_excludes_sample_at_valid_to(spark):
    hourly = spark.createDataFrame(
        [("a/1", T0, 1.0), ("a/1", T0 + dt.timedelta(hours=1), 1.2)],
        "tide_station_id STRING, observation_time TIMESTAMP, water_level_m DOUBLE",
    )
    st = spark.createDataFrame(
        [("a/1", 5, None, T0 + dt.timedelta(hours=1))],
        "tide_station_id STRING, spot_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP",
    )
    rows = tides.station_tide_hours(hourly, st).collect()
    assert [r["observation_time"] for r in rows] == [T0]


def _spine(spark, zone, day):
    spots = spark.createDataFrame([(1, zone)], "spot_id BIGINT, timezone STRING")
    d = dt.date.fromisoformat(day)
    # Light bounds wide enough to keep every hour of the local day.
    daylight = spark.createDataFrame(
        [(1, d, dt.datetime.combine(d, dt.time()) - dt.timedelta(hours=14),
          dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=38))],
        "spot_id BIGINT, observation_date DATE, first_light TIMESTAMP, last_light TIMESTAMP",
    )
    return expected_hours(daylight, spots).orderBy("observation_time").collect()


def test_clock_changes_in_spine(spark):
    assert len(_spine(spark, "Europe/Paris", "2026-03-29")) == 23
    assert len(_spine(spark, "Europe/Paris", "2026-10-25")) == 25
    assert len(_spine(spark, "Europe/Paris", "2026-11-08")) == 24


def test_half_hour_zone_spine_on_half_hours(spark):
    rows = _spine(spark, "Asia/Kolkata", "2026-11-08")
    assert rows and all(r["observation_time"].minute == 30 for r in rows)


def test_local_time_repeats_an_hour_when_summer_time_ends(spark):
    instants = [dt.datetime(2026, 11, 1, 8, 0), dt.datetime(2026, 11, 1, 9, 0)]
    df = spark.createDataFrame([(t, "America/Los_Angeles") for t in instants], "t TIMESTAMP, z STRING")
    got = [r[0] for r in df.select(local_wall_time(F.col("t"), F.col("z"))).collect()]
    assert got == [dt.datetime(2026, 11, 1, 1, 0), dt.datetime(2026, 11, 1, 1, 0)]


def test_run_window_is_inclusive_and_retry_stable(spark):
    days = [dt.datetime(2026, 9, 29, 23), dt.datetime(2026, 9, 30, 0), dt.datetime(2026, 10, 7, 23), dt.datetime(2026, 10, 8, 0)]
    df = spark.createDataFrame([(t,) for t in days], "observation_time TIMESTAMP")
    first = sorted(r[0] for r in in_run_window(df, "2026-09-30").collect())
    again = sorted(r[0] for r in in_run_window(df, "2026-09-30").collect())
    assert first == again == days[1:3]
