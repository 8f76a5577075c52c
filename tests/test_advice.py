"""Surf windows, trust in forecasts and corrected wave heights."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from swellgrid.plans import advice
from swellgrid.plans.registry import load_buoys
from swellgrid.plans.reviews import buoy_pairs
from swellgrid.plans.surf import SurfModel
from swellgrid.session import prepare_session
from swellgrid.sources import buoys
from swellgrid.sources.tables import RawTables

T = dt.datetime(2026, 11, 7)
HOURS = "spot_id LONG, observation_time TIMESTAMP, local_observation_time TIMESTAMP_NTZ, is_surfable_light BOOLEAN, surf_index DOUBLE"


def test_windows_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(s, T + dt.timedelta(hours=h), T + dt.timedelta(hours=h - 5), rng.choice([True, True, True, None, False]), rng.choice([None, 49.9999999, 50.0, 60.0, 70.0]))
            for s in range(5) for h in range(80) if rng.random() < 0.9]
    good = {(s, t): round(i, 6) for s, t, _l, lit, i in rows if lit and i is not None and round(i, 6) >= 50}
    want, hour = set(), dt.timedelta(hours=1)
    for s, t in good:
        if (s, t - hour) in good:
            continue
        run = [t]
        while (s, run[-1] + hour) in good:
            run.append(run[-1] + hour)
        values = [good[s, x] for x in run]
        want.add((s, t, t - dt.timedelta(hours=5), run[-1] + hour, len(run), round(sum(values) / len(run), 6), max(values), run[values.index(max(values))]))
    got = advice.runs_of_good_hours(spark.createDataFrame(rows, HOURS)).collect()
    assert {(*r[:5], round(r[5], 6), *r[6:]) for r in got} == want and len(got) == len(want) > 20


def test_loss_of_the_advised_hour(spark):
    day, next_day = T.date(), T.date() + dt.timedelta(days=1)
    hour = lambda h: T + dt.timedelta(hours=h)
    rows = [
        (1, 1, day, hour(8), 60.0, 70.0, "GOOD", "VERY_GOOD"), (1, 1, day, hour(9), 80.0, 70.0, "VERY_GOOD", "VERY_GOOD"),  # a tie: the earlier is advised
        (1, 1, next_day, hour(32), 90.0, 50.0, "VERY_GOOD", "GOOD"), (1, 1, next_day, hour(33), 20.0, 40.0, "POOR", "FAIR"),
        (1, 1, next_day, hour(34), None, 99.0, None, "VERY_GOOD"), (1, 2, day, hour(8), 60.0, 60.0, "GOOD", "GOOD"),
    ]
    names = "spot_id LONG, forecast_horizon_days INT, local_date DATE, observation_time TIMESTAMP, surf_index DOUBLE, replayed_index DOUBLE, surf_quality_band STRING, replayed_band STRING"
    got = advice.trust_by_horizon(spark.createDataFrame(rows, names)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 1, 10.0, 20.0, 0.25), (1, 2, 1, 1, 0.0, 0.0, 1.0)]


def test_the_latest_wind_replayed_changes_nothing(spark, sf0001):
    m = SurfModel(spark, sf0001)
    latest = m.raw.weather_hourly.select("spot_id", "observation_time", F.lit(3).alias("forecast_horizon_days"), "wind_speed_10m", "wind_direction_10m")
    replayed = advice.replayed_with(m.scored_with_inputs.where("is_surfable_light AND surf_index IS NOT NULL"), latest)
    got = advice.trust_by_horizon(replayed).collect()
    assert got and all((r.max_loss, r.same_band_share) == (0.0, 1.0) for r in got)


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"])
def test_corrected_heights_come_nearer_to_the_buoys(spark, sf0001, folder):
    data_dir, cutoff = sf0001.replace("sf0.001", folder), "2026-11-07"
    got = advice.correct_wave_height(spark, data_dir, cutoff).cache()
    raw = RawTables(spark, data_dir)
    assert got.count() == raw.marine_hourly.where(F.col("observation_time") >= cutoff).count()
    assert got.where("corrected_wave_height_m < 0 OR (wave_height_m IS NULL) <> (corrected_wave_height_m IS NULL)").count() == 0
    pairs = buoy_pairs(buoys.buoy_pivot(load_buoys(raw).rows), raw.marine_hourly).where("measure = 'wave_height'")
    errors = pairs.join(got, ["spot_id", "observation_time"]).agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("feed") - F.col("buoy"))).alias("own"), F.avg(F.abs(F.col("corrected_wave_height_m") - F.col("buoy"))).alias("corrected")).first()
    assert errors.n >= 100 and errors.corrected <= 0.9 * errors.own


def test_corrections_of_odd_heights(spark):
    prepare_session(spark)
    pairs = spark.createDataFrame([(1, 1.0 + i % 5, 2.0) for i in range(500)] + [(2, 1.0, 3.0)], "spot_id LONG, feed DOUBLE, buoy DOUBLE")
    heights = [(1, 3.0), (1, 9.0), (1, None), (1, float("nan")), (2, 1.0), (3, 1.5), (3, -0.5)]
    marine = spark.createDataFrame([(s, T, h) for s, h in heights], "spot_id LONG, observation_time TIMESTAMP, wave_height DOUBLE")
    got = {(r.spot_id, str(r.wave_height_m)): r.corrected_wave_height_m for r in advice.with_corrected_heights(marine, advice.height_corrections(pairs)).collect()}
    assert got[1, "3.0"] == pytest.approx(2.05, abs=0.01) and got[1, "None"] is None and got[1, "nan"] is None
    assert got[1, "9.0"] == pytest.approx(6.14, abs=0.02)  # four metres above all that was seen
    assert 1.0 < got[2, "1.0"] < 1.1 and got[3, "1.5"] == 1.5 and got[3, "-0.5"] == 0.0
