"""The conditions model against the reference SQL of its parts, and what is read from it."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from swellgrid.functions import curves
from swellgrid.plans import history, hourly, marts
from swellgrid.plans.oracles import ORACLE_SQL

from .compare import assert_same, duckdb_frame

T = dt.datetime(2026, 10, 1)
KEY = ["spot_id", "observation_time"]


def _part(name, data_dir):
    return duckdb_frame(ORACLE_SQL[name], data_dir)


def test_conditions_join_all_their_parts(spark, sf0001):
    got = marts.surf_conditions(spark, sf0001)
    assert len(got.columns) == 44
    want = _part("aligned_conditions", sf0001)
    for name in ("wind_relative_angle_class", "swell_alignment", "daylight_flags", "local_time"):
        part = _part(name, sf0001)
        want = want.merge(part[[*KEY, *(c for c in part if c not in want)]], on=KEY, how="left")
    tides = _part("station_tide_hours", sf0001)
    shared = [c for c in want if c in got.columns]
    assert len(shared) > 20 and {"wind_condition", "is_surfable_light", "local_date"} <= set(shared)
    assert_same(got.select(*shared).toPandas(), want[shared])
    levels = [c for c in tides if c in got.columns and c not in shared]
    rows = {(s, pd.Timestamp(t).tz_localize(None) if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t).tz_convert("UTC").tz_localize(None)) for s, t in tides[KEY].itertuples(index=False)}
    hours = got.select(*KEY, "water_level_m", "tide_phase").toPandas()
    with_tide = {(s, pd.Timestamp(t)) for s, t, phase in hours[[*KEY, "tide_phase"]].itertuples(index=False) if phase is not None}
    assert levels and with_tide == rows & {(s, pd.Timestamp(t)) for s, t in hours[KEY].itertuples(index=False)}


def test_lit_hours_of_one_day(spark, sf0001):
    flags, times = _part("daylight_flags", sf0001), _part("local_time", sf0001)
    lit = flags[flags.is_surfable_light.fillna(False).astype(bool)].merge(times, on=KEY)
    spot = int(lit.spot_id.iloc[0])
    day = pd.Timestamp(lit[lit.spot_id == spot].local_date.iloc[-1]).date()
    mine = lit[(lit.spot_id == spot) & (pd.to_datetime(lit.local_date).dt.date == day)]
    got = hourly.spot_day_slice(spark, sf0001, spot, str(day)).toPandas()
    assert got.local_observation_time.tolist() == sorted(pd.to_datetime(mine.local_observation_time).tolist()) and len(got) > 0
    assert list(got) == ["observation_time", "local_observation_time", "wind_speed_kmh", "swell_height_m", "swell_period_s"]
    assert hourly.spot_day_slice(spark, sf0001, -1, str(day)).count() == 0


def test_swell_blend_and_labels(spark):
    blend = spark.range(1).select(curves.swell_index(F.lit(80.0), F.lit(60.0), F.lit(20.0)), curves.swell_index(F.lit(80.0), F.lit(None).cast("double"), F.lit(20.0)))
    assert tuple(blend.first()) == (60.0, None)
    rows = [(1, T, "CROSS_SHORE", dt.date(2026, 11, 1), 62.5), (2, T, "OFFSHORE", dt.date(2026, 12, 25), 63.5), (3, T, None, None, None)]
    got = hourly.with_labels(spark.createDataFrame(rows, "spot_id LONG, observation_time TIMESTAMP, wind_condition STRING, local_date DATE, wind_index DOUBLE"))
    assert [tuple(r)[2:] for r in got.orderBy("spot_id").collect()] == [
        ("Cross Shore", "Sunday 1 November 2026", "62"), ("Offshore", "Friday 25 December 2026", "64"), (None, None, "No data")]


def test_swell_index_of_every_hour(spark, sf0001):
    parts = hourly.swell_height_index(spark, sf0001).join(hourly.swell_period_index(spark, sf0001), KEY).join(hourly.swell_index(spark, sf0001), KEY).join(
        hourly.direction_scores(spark, sf0001), KEY)
    rest = F.col("swell_index") - 0.5 * F.col("swell_height_index") - 0.25 * F.col("swell_period_index")
    far = parts.where(F.abs(rest - 0.25 * F.col("calculated_swell_direction_index")) > 1e-6)
    assert parts.where("swell_index IS NOT NULL").count() > 0 and far.count() == 0


def test_archives_joined_by_hour(spark):
    times = "spot_id LONG, observation_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE, "
    weather_names = ["temperature_2m", "precipitation", "cloud_cover", "visibility", "wind_speed_10m", "wind_direction_10m", "wind_gusts_10m"]
    marine_names = ["wave_height", "wave_direction", "wave_period", "swell_wave_height", "swell_wave_direction", "swell_wave_period", "sea_surface_temperature"]
    hour = dt.timedelta(hours=1)
    weather = spark.createDataFrame([(s, t, 0.0, 0.0, *map(float, range(1, 8))) for s, t in ((1, T), (1, T + hour), (2, T), (3, T))], times + ", ".join(f"{c} DOUBLE" for c in weather_names))
    marine = spark.createDataFrame([(s, t, 0.0, 0.0, *map(float, range(11, 18))) for s, t in ((1, T), (2, T), (3, T + hour))], times + ", ".join(f"{c} DOUBLE" for c in marine_names))
    profiles = spark.createDataFrame([(1, "kelp", "UTC", 90.0), (3, "reef", "UTC", 80.0)], "spot_id LONG, spot_name STRING, timezone STRING, break_orientation_deg DOUBLE")
    got = history.historical_conditions_of(weather, marine, profiles).collect()
    assert [tuple(r) for r in got] == [(1, T, "kelp", "UTC", 90.0, *map(float, range(1, 8)), *map(float, range(11, 18)))]
    assert [list(r.asDict())[i] for r in got for i in (5, 8, 12, 13, 15, 17, 18)] == [
        "air_temperature_c", "visibility_m", "wave_height_m", "wave_direction_deg", "swell_height_m", "swell_period_s", "sea_surface_temperature_c"]


def test_percentiles_are_observed_values_of_the_right_rank(spark):
    rows = [(1, float(i * 7 % 1000)) for i in range(1000)] + [(1, None), (1, float("nan")), (2, 5.0), (3, None)]
    got = history.period_percentiles(spark.createDataFrame(rows, "spot_id LONG, swell_wave_period DOUBLE")).orderBy("spot_id").collect()
    assert [r.spot_id for r in got] == [1, 2] and tuple(got[1])[1:] == (1, 5.0, 5.0, 5.0, 5.0) and got[0].n == 1000
    assert all(abs(value - (1000 * q - 1)) <= 10 for value, q in zip(tuple(got[0])[2:], (0.25, 0.5, 0.75, 0.9)))
