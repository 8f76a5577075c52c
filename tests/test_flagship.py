"""One day worked out by hand, from scored hours through the gate to the best hour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, TimestampNTZType, TimestampType

from swellgrid.plans import checks, marts, surf
from swellgrid.plans.surf import SurfModel

DAY = dt.date(2026, 11, 8)
START = dt.datetime(2026, 11, 8, 7)


@pytest.fixture(scope="module")
def hours(spark, sf0001):
    """Builds scored hours: whatever a test doesn't name has a harmless value."""
    schema = SurfModel(spark, sf0001).week_scored_hours.schema
    plain = {StringType: "x", DateType: DAY, TimestampType: START, TimestampNTZType: START, BooleanType: True}

    def build(*rows):
        filled = []
        for spot, hour, index, *changes in rows:
            time = START + dt.timedelta(hours=hour)
            row = {f.name: plain.get(type(f.dataType), 1) for f in schema}
            row = {k: float(v) if isinstance(v, int) and not isinstance(v, bool) else v for k, v in row.items()}
            row |= {"spot_id": spot, "observation_time": time, "local_observation_time": time, "tide_phase": "RISING", "surf_index": index,
                    "swell_index": 80.0, "wind_index": 80.0, "tide_index": 80.0, "surf_quality_band": _band(index), **(changes[0] if changes else {})}
            filled.append(tuple(int(row[f.name]) if f.dataType.typeName() in ("long", "integer") else row[f.name] for f in schema))
        return spark.createDataFrame(filled, schema)

    return build


def _band(index):
    if index is None:
        return None
    return next(name for least, name in ((85, "EXCELLENT"), (70, "VERY_GOOD"), (50, "GOOD"), (30, "FAIR"), (0, "POOR")) if index >= least)


def _expected(spark, *rows):
    return spark.createDataFrame([(s, DAY, START + dt.timedelta(hours=h)) for s, h in rows], "spot_id LONG, local_date DATE, observation_time TIMESTAMP")


def test_only_whole_days_pass_the_gate(spark, hours):
    full = [(h, 60.0) for h in range(3)]
    faults = {
        2: {"surf_index": None}, 3: {"tide_phase": "UNKNOWN"}, 4: {"wave_height_m": None}, 5: {"local_date": DAY + dt.timedelta(days=1)}, 6: {"swell_index": None}}
    rows = [(1, *x) for x in full]
    for spot, fault in faults.items():
        rows += [(spot, 0, 60.0), (spot, 1, 60.0, fault), (spot, 2, 60.0)]
    rows += [(7, 0, 60.0), (7, 2, 60.0)]  # an hour is missing
    rows += [(8, h, 60.0, {"is_surfable_light": False}) for h in range(3)]
    rows += [(9, 0, 60.0, {"is_surfable_light": False}), (9, 1, 60.0), (9, 2, 60.0)]
    scored = hours(*rows)
    complete = surf.complete_days(_expected(spark, *((s, h) for s in range(1, 10) for h in range(3))), scored, "2026-11-07")
    assert sorted(map(tuple, complete.collect())) == [(1, DAY), (9, DAY)]
    assert surf.complete_days(_expected(spark, (1, 0), (1, 1), (1, 2)), scored, "2026-11-09").count() == 0  # outside the week
    mart = surf.hourly_mart(scored, complete)
    assert sorted((r.spot_id, r.observation_time.hour) for r in mart.collect()) == [(1, 7), (1, 8), (1, 9), (9, 8), (9, 9)]
    assert mart.columns == surf.SCORED_HOUR_COLUMNS


def test_a_day_rolled_up_by_hand(hours):
    day = hours(
        (1, 0, 20.0, {"wave_height_m": 1.0}), (1, 1, 40.0, {"wave_height_m": 2.0}), (1, 2, 90.0, {"wave_height_m": 3.0}),
        (1, 3, 90.0, {"wave_height_m": None}), (1, 4, 75.0), (1, 5, 55.0), (1, 6, None), (2, 0, None), (1, 7, 99.0, {"is_surfable_light": False}))
    one, none = sorted(surf.daily_mart(day).collect(), key=lambda r: r.spot_id)
    assert (one.best_hour, one.best_surf_index) == (START + dt.timedelta(hours=2), 90.0)  # the earlier of two equal hours
    assert (one.excellent_hours, one.very_good_hours, one.good_hours, one.fair_hours, one.poor_hours, one.scored_hours) == (2, 1, 1, 1, 1, 6)
    assert (one.surf_index_min, one.surf_index_max) == (20.0, 90.0) and one.surf_index_avg == pytest.approx(370 / 6)
    assert one.avg_wave_height_m == pytest.approx((1 + 2 + 3 + 1 + 1 + 1) / 6) and one.surf_quality_band == "GOOD" and one.forecast_date == DAY
    assert (none.best_surf_index, none.scored_hours, none.surf_quality_band) == (None, 0, None) and none.best_hour == START
    assert list(one.asDict()) == surf.DAILY_COLUMNS


def test_last_reliable_tide_looks_at_all_hours(spark):
    from swellgrid.operators.scoring import with_last_reliable_tide

    rows = [(1, START, 5.0), (1, START + dt.timedelta(hours=1), 6.0), (1, START + dt.timedelta(hours=2), None), (2, START, None)]
    df = spark.createDataFrame(rows, "spot_id LONG, observation_time TIMESTAMP, tide_index DOUBLE")
    got = with_last_reliable_tide(df).select("spot_id", F.col("last_reliable_tide_observation_time").alias("last")).distinct().collect()
    assert {(r.spot_id, r.last) for r in got} == {(1, START + dt.timedelta(hours=1)), (2, None)}


def test_tide_scores_that_contradict_each_other(hours):
    rows = {0: {}, 1: {"water_level_m": None, "tide_position": None, "tide_index": None}, 2: {"tide_position": None, "tide_index": None},
            3: {"water_level_m": None}, 4: {"tide_position": None}, 5: {"tide_index": None}}
    found = checks.tide_null_faults(hours(*((1, h, 50.0, change) for h, change in rows.items()))).collect()
    assert sorted(r.observation_time.hour - 7 for r in found) == [3, 4, 5]


def test_days_that_contradict_themselves(hours):
    day = surf.daily_mart(hours((1, 0, 20.0), (1, 1, 40.0)))
    faults = {"fair_hours": 2, "scored_hours": 3, "surf_index_min": 31.0, "surf_index_max": 29.0}
    assert checks.daily_count_faults(day).count() == 0
    for column, value in faults.items():
        assert checks.daily_count_faults(day.withColumn(column, F.lit(value))).count() == 1, column


def test_best_hours_of_the_week(spark, sf0001):
    mart = SurfModel(spark, sf0001).hourly_mart.select("spot_id", "local_date", "local_observation_time", "surf_index").collect()
    want = {}
    for r in sorted(mart, key=lambda r: (-r.surf_index, r.local_observation_time)):
        want.setdefault((r.spot_id, r.local_date), (r.local_observation_time, r.surf_index))
    got = marts.best_hour_week(spark, sf0001).collect()
    assert {(r.spot_id, r.local_date): (r.best_hour, r.best_surf_index) for r in got} == want and len(got) == len(want) > 0
