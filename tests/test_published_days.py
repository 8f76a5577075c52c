"""Faults planted in made-up published days and tide scores."""

import datetime as dt

from swellgrid.plans.checks import published_day_faults, tide_score_checks
from swellgrid.plans.surf import SurfModel, in_publish_week

DAY = dt.date(2026, 11, 8)
HOURS = [dt.datetime(2026, 11, 8, h) for h in range(6, 10)]


def test_missing_and_unlit_hours(spark):
    expected = spark.createDataFrame([(s, DAY, h) for s in (1, 2) for h in HOURS], "spot_id LONG, local_date DATE, observation_time TIMESTAMP")
    night = dt.datetime(2026, 11, 8, 2)
    rows = [(1, DAY, h, True) for h in HOURS if h != HOURS[1]] + [(1, DAY, night, False)]
    published = spark.createDataFrame(rows, "spot_id LONG, local_date DATE, observation_time TIMESTAMP, is_surfable_light BOOLEAN")
    found = {tuple(r) for r in published_day_faults(published, expected).collect()}
    assert found == {(1, DAY, HOURS[1], "missing"), (1, DAY, night, "unlit")}


def test_tide_score_ranges(spark):
    rows = [(1, HOURS[0], 0.0, 100.0), (2, HOURS[0], 1.5, None), (3, HOURS[0], None, -1.0)]
    scored = spark.createDataFrame(rows, "spot_id LONG, observation_time TIMESTAMP, tide_position DOUBLE, tide_index DOUBLE")
    found = {tuple(r) for r in tide_score_checks(scored).collect()}
    assert found == {("tide_position_index.tide_position", "2|2026-11-08 06:00:00", 1.5), ("tide_position_index.tide_index", "3|2026-11-08 06:00:00", -1.0)}


def test_publish_week_is_scored_with_the_tides_of_all_history(spark, sf0001):
    model = SurfModel(spark, sf0001)
    week = model.week_scored_hours_written
    whole = in_publish_week(model.scored_hours, model.as_of)
    assert week.count() > 0
    assert sorted(map(str, week.collect())) == sorted(map(str, whole.collect()))
    # The first hours of the week follow a turning point of the day before.
    assert week.where("prev_turning_time < DATE'2026-11-07'").count() > 0
