"""Payload decoding: rules, reasons, offsets and absent variables.

The payload texts below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from swellgrid.session import new_output_dir
from swellgrid.sources import payloads

SCHEMA = "landing_file STRING, provider STRING, item_key STRING, fetched_at TIMESTAMP, payload STRING"
T = dt.datetime(2026, 11, 8, 4)


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _weather(times, **arrays):
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "elevation": 3.0,
                       "hourly": {"time": times, **arrays}})


def test_weather_rules_and_decoding(spark):
    times = ["2026-11-08T00:00", "2026-11-08T01:00+02:00"]
    batch = _batch(spark, [
        ("w/1.json", "weather", "1", T, _weather(times, temperature_2m=[10.0, 11.0])),
        ("w/2.json", "weather", "2", T, _weather(times, temperature_2m=[10.0])),  # short array
        ("w/3.json", "weather", "3", T, '{"latitude": 1.0, "hourly": {"time": ["2026-11-08T00:00"'),
        ("w/4.json", "weather", "4", T, json.dumps({"latitude": 1.0, "hourly": {}})),
    ])
    decoded = payloads.decode_hourly(batch, "weather")
    rows = sorted(decoded.rows.collect(), key=lambda r: r["observation_time"])
    assert [r["spot_id"] for r in rows] == [1, 1]
    # The offset is discarded: wall time read as UTC.
    assert [r["observation_time"] for r in rows] == [dt.datetime(2026, 11, 8, 0), dt.datetime(2026, 11, 8, 1)]
    assert [r["temperature_2m"] for r in rows] == [10.0, 11.0]
    assert all(r["wind_speed_10m"] is None for r in rows)  # absent variable
    reasons = {r["item_key"]: r["reason"] for r in decoded.quarantine.collect()}
    assert reasons == {"2": "length_mismatch", "3": "invalid_json", "4": "missing_field"}


def test_forecast_needs_every_horizon_and_converts_offsets(spark):
    times = ["2026-11-09T00:00Z", "2026-11-09T01:00+01:00"]
    full = {f"{v}_previous_day{h}": [float(h), float(h)] for v in payloads.FORECAST_VARIABLES for h in payloads.HORIZONS}
    partial = dict(full)
    partial.pop("cloud_cover_previous_day7")
    batch = _batch(spark, [
        ("f/1.json", "forecast", "1", T, json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {"time": times, **full}})),
        ("f/2.json", "forecast", "2", T, json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": {"time": times, **partial}})),
    ])
    decoded = payloads.decode_forecast(batch)
    rows = decoded.rows.collect()
    assert len(rows) == 14
    assert sorted({r["observation_time"] for r in rows}) == [dt.datetime(2026, 11, 9, 0), dt.datetime(2026, 11, 9, 0)][:1]
    assert {r["forecast_horizon_days"]: r["temperature_2m"] for r in rows} == {h: float(h) for h in payloads.HORIZONS}
    assert [(r["item_key"], r["reason"]) for r in decoded.quarantine.collect()] == [("2", "missing_field")]


def test_archive_zips_to_shortest_array(spark):
    arrays = {v: [1.0, 2.0, 3.0] for v in payloads.WEATHER_ARCHIVE_VARIABLES}
    arrays["visibility"] = [5.0, 6.0]
    batch = _batch(spark, [("a/1.json", "weather_archive", "1", T, json.dumps(
        {"hourly": {"time": ["2026-09-01T00:00", "2026-09-01T01:00", "2026-09-01T02:00"], **arrays}}))])
    rows = payloads.decode_archive(batch, "weather_archive").rows.collect()
    assert sorted(r["visibility"] for r in rows) == [5.0, 6.0]


def test_json_must_be_one_value(spark):
    good = ['{"a": [1, {"b": null}]}', " [] ", '"x"', '{"a": "]}"}']
    bad = ['{"a": 1} x', '{"a": 1}{"a": 1}', '{"a": 1', '{"a": 1}, "k": 2', "1, 2", "1]", "1]} x", "1} x", "", None, "{'a': 1}"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i INT, x STRING")
    got = {r[0] for r in df.where(payloads.is_json(F.col("x"))).select("i").collect()}
    assert got == set(range(len(good)))


def test_a_very_large_payload_is_read(spark):
    part = F.repeat(F.when(F.col("id") == 0, F.lit('"' + "x" * 997 + '", ')), 135_000)
    text = spark.range(1).select(F.concat(F.lit('{"note": ['), part, F.lit('""]}')).alias("x"))
    folder = new_output_dir(spark, "test-large")
    text.write.parquet(folder)
    written = spark.read.parquet(folder)
    assert written.where(F.octet_length("x") > 134_000_000).select(payloads.is_json(F.col("x"))).first()[0]
