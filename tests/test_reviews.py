"""Reviews of loads, days, buoys and stations on small made-up rows, and against the published days."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from swellgrid.plans import marts, reviews
from swellgrid.session import new_output_dir
from swellgrid.sources import parameter_files
from swellgrid.sources.schemas import BUOY_PLATFORMS, BUOY_READINGS, FEED_PAYLOADS, HEAT_PAGES, SURF_SPOTS, TIDE_STATIONS
from swellgrid.sources.tables import RawTables

T = dt.datetime(2026, 11, 8, 10)


def _table(spark, ddl, rows):
    """Rows given as dicts, with NULL for every column they leave out."""
    schema = spark.createDataFrame([], ddl).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_refused_items(spark):
    folder = new_output_dir(spark, "test-refused")
    payload = lambda n, provider, key, text, at=T: {"landing_file": f"{n}.json", "provider": provider, "item_key": key, "fetched_at": at, "payload": text}
    station = '[{"id": "s/1", "license": {"commercial_use": %s}}]'
    tables = {
        "feed_payloads": (FEED_PAYLOADS, [
            payload(1, "weather", "1", '{"hourly": {"time": ["2026-11-08T00:00", "soon"]}}'),
            payload(2, "weather", "two", '{"hourly": {"time": ["2026-11-08T00:00"]}}'),
            payload(3, "weather", "3", "{"), payload(4, "weather", "3", "[]", T - dt.timedelta(days=1)),
            payload(5, "daylight", "1", '{"days": [{"date": "2026-11-08"}, {"date": null}]}'),
            payload(6, "tide_timeline", "s/1", '{"timeline": [{"time": "2026-11-08T00:00Z", "level": 1}]}'),
            payload(7, "station_catalog", "1", station % "false"), payload(8, "station_catalog", "2", station % "true"),
            payload(9, "station_catalog", "3", station % "false"),
        ]),
        "tide_stations": (TIDE_STATIONS, [{"tide_station_id": "s/3", "spot_id": 3, "is_active": True}]),
        "surf_spots": (SURF_SPOTS, [{"spot_id": 1, "spot_name": "Known "}]),
        "buoy_platforms": (BUOY_PLATFORMS, [
            {"platform_id": "a", "spot_name": "Known ", "variables": ["VHM0"]}, {"platform_id": "b", "spot_name": "Known", "variables": ["VHM0"]}]),
        "buoy_readings": (BUOY_READINGS, [
            {"platform_id": "a", "time": "late", "variable": "VHM0"}, {"platform_id": "a", "time": "later", "variable": "VHM0"},
            {"platform_id": "b", "time": "late", "variable": "TEMP"}]),
        "heat_pages": (HEAT_PAGES, [{"event_id": "e", "spot_name": n} for n in ("Known ", "Nowhere")]),
    }
    for name, (ddl, rows) in tables.items():
        _table(spark, ddl, rows).write.parquet(f"{folder}/{name}.parquet")
    got = [tuple(r) for r in reviews.refused_items(spark, folder).collect()]
    assert sorted(got) == [
        ("buoy", "a", "unreadable_time"), ("buoy", "b", "unknown_spot"), ("daylight", "1", "unreadable_time"), ("event", "e", "unknown_spot"),
        ("station_catalog", "1", "no_licensed_station"), ("weather", "1", "unreadable_time"), ("weather", "3", "invalid_json"), ("weather", "two", "unreadable_key"),
    ]


def test_ready_days_of_the_week_are_the_published_ones(spark, sf0001):
    days = {(r["spot_id"], r["local_date"]): r for r in reviews.publish_readiness(spark, sf0001).collect()}
    known = RawTables(spark, sf0001).daylight_days.select("spot_id", "observation_date").distinct().count()
    assert len(days) == known
    published = {(r["spot_id"], r["local_date"]) for r in marts.complete_days(spark, sf0001).collect()}
    inside = lambda d: dt.date(2026, 11, 8) <= d <= dt.date(2026, 11, 12)
    assert {k for k in published if inside(k[1])} == {k for k, r in days.items() if r["ready"] and inside(k[1])} != set()
    assert all(days[k]["ready"] for k in published)
    for r in days.values():
        assert all(0 <= r[c] <= r["expected_hours"] - r["missing_hours"] for c in ("feed_gap_hours", "tide_gap_hours", "unscored_hours"))


def test_marine_errors(spark):
    buoy = "spot_id LONG, platform_id STRING, observation_time TIMESTAMP, significant_wave_height_m DOUBLE, peak_wave_period_s DOUBLE, mean_wave_direction_deg DOUBLE, sea_surface_temperature_c DOUBLE"
    feed = "spot_id LONG, observation_time TIMESTAMP, wave_height DOUBLE, wave_peak_period DOUBLE, wave_direction DOUBLE, sea_surface_temperature DOUBLE"
    pivot = spark.createDataFrame([
        (1, "p", T + dt.timedelta(minutes=59), 1.0, 9999.0, 10.0, None), (1, "p", T + dt.timedelta(hours=1), 3.0, 8.0, 180.0, 15.0)], buoy)
    marine = spark.createDataFrame([(1, T, 2.0, 8.0, 350.0, 15.0), (1, T + dt.timedelta(hours=1), 2.0, None, 0.0, math.nan)], feed)
    got = {r["measure"]: tuple(r)[3:] for r in reviews.marine_errors(pivot, marine).collect()}
    assert got == {"wave_height": (2, 0.0, 1.0, 1.0), "direction": (2, 80.0, 100.0, pytest.approx(math.sqrt((400 + 32400) / 2)))}


def test_station_comparison(spark):
    stations = _table(spark, TIDE_STATIONS, [
        {"tide_station_id": "old", "spot_id": 1, "is_active": False, "chart_datum": "LAT", "distance_to_spot_km": 5.0},
        {"tide_station_id": "new", "spot_id": 1, "is_active": True, "chart_datum": "LAT", "distance_to_spot_km": 3.0, "commercial_use": True},
        {"tide_station_id": "mute", "spot_id": 1, "is_active": False},
        {"tide_station_id": "alone", "spot_id": 2, "is_active": True},
    ])
    hour = lambda i: T + dt.timedelta(hours=i)
    levels = [("old", hour(0), 1.0, "m"), ("old", hour(1), 2.0, "m"), ("old", hour(2), None, "m"), ("old", hour(3), math.nan, None),
              ("new", hour(0), 1.5, "m"), ("new", hour(1), 3.5, "m"), ("new", hour(2), 3.0, "m"), ("new", hour(3), 3.0, "m")]
    hourly = spark.createDataFrame(levels, "tide_station_id STRING, observation_time TIMESTAMP, water_level_m DOUBLE, units STRING")
    got = {r["old_station_id"]: tuple(r) for r in reviews.compare_stations(stations, hourly, hourly).collect()}
    assert got == {
        "old": (1, "old", "new", True, True, True, -2.0, 2, 1.0, 0.5, 1.5),
        "mute": (1, "mute", "new", True, None, None, None, 0, None, None, None),
    }


def test_parameter_files_keep_every_text(spark):
    path = f"{new_output_dir(spark, 'test-file')}/spots.csv"
    lines = "spot_id,spot_name,country,region,latitude,longitude,timezone\n" '1," é😀, ""x"" \\",\\,"",0.1,-1.0E-5,"a\r\nb"\n2, a ,NULL,,,,\n'
    spark.createDataFrame([(lines,)], "value STRING").coalesce(1).write.option("lineSep", "\n").text(path)
    rows = parameter_files.read_parameter_file(spark, path, parameter_files.PARAMETER_FILES["spots"]).where(F.col("spot_id").isNotNull())
    assert sorted(map(tuple, rows.collect())) == [
        (1, ' é😀, "x" \\', "\\", "", 0.1, -1e-5, "a\r\nb"), (2, " a ", "NULL", None, None, None, None)]
