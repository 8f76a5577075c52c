"""Hand-worked values of the scoring curves, direction scores and blends."""

import pytest
from pyspark.sql import functions as F

from swellgrid.functions import curves
from swellgrid.sources.schemas import THRESHOLD_COLUMNS

THRESHOLDS = {
    "wind_optimal_max_kmh": 10.0, "wind_very_good_max_kmh": 18.0, "wind_good_max_kmh": 28.0,
    "wind_poor_max_kmh": 35.0, "wind_extreme_kmh": 40.0,
    "swell_height_low_max_m": 0.8, "swell_height_optimal_min_m": 1.2,
    "swell_height_optimal_max_m": 1.8, "swell_height_large_min_m": 2.2,
    "swell_height_extreme_min_m": 2.8,
    "period_too_short_s": 6.0, "period_optimal_min_s": 11.0, "period_optimal_max_s": 13.0,
    "period_too_long_s": 15.0,
    "size_too_small_max_m": 0.8, "size_ideal_min_m": 1.1, "size_ideal_max_m": 1.6,
    "size_large_min_m": 1.8, "size_extreme_min_m": 2.5,
    "tide_low_score": 90.0, "tide_low_mid_score": 100.0, "tide_mid_score": 100.0,
    "tide_high_mid_score": 95.0, "tide_high_score": 90.0,
}


def _curve_values(spark, fn, xs, thresholds):
    cols = ", ".join(f"{c} DOUBLE" for c in THRESHOLD_COLUMNS)
    rows = [(float(x) if x is not None else None, *[thresholds.get(c) for c in THRESHOLD_COLUMNS]) for x in xs]
    df = spark.createDataFrame(rows, f"x DOUBLE, {cols}")
    out = df.select(fn(F.col("x"), curves.threshold_columns()).alias("y")).collect()
    return [r["y"] for r in out]


@pytest.mark.parametrize(
    "fn, cases",
    [
        (curves.wind_speed_index, {10: 100, 14: 90, 23: 60, 31.5: 25, 37.5: 5, 41: 0}),
        (curves.swell_height_index, {0.4: 15, 1.0: 47.5, 1.5: 100, 2.0: 55, 2.5: 27.5, 5.6: 5}),
        (curves.swell_period_index, {3: 15, 8.5: 47.5, 12: 100, 14: 55, 18: 37.5}),
        (curves.size_index, {0.5: 20, 0.95: 60, 1.3: 100, 1.7: 80, 2.15: 30, 3: 0}),
    ],
)
def test_curves_match_hand_worked_values(spark, fn, cases):
    got = _curve_values(spark, fn, list(cases), THRESHOLDS)
    for (x, want), y in zip(cases.items(), got):
        assert y == pytest.approx(want, abs=1e-9), x


def test_null_input_gives_null(spark):
    for fn in (curves.wind_speed_index, curves.swell_height_index, curves.swell_period_index, curves.size_index):
        assert _curve_values(spark, fn, [None], THRESHOLDS) == [None]


def test_all_null_thresholds(spark):
    assert _curve_values(spark, curves.wind_speed_index, [12.0], {}) == [0.0]
    assert _curve_values(spark, curves.size_index, [1.2], {}) == [0.0]
    assert _curve_values(spark, curves.swell_height_index, [1.2], {}) == [100.0]
    assert _curve_values(spark, curves.swell_period_index, [12.0], {}) == [100.0]


def test_tide_index(spark):
    rows = [(p, *[THRESHOLDS[c] for c in curves.TIDE_SCORE_COLUMNS]) for p in (0.125, 0.5, 0.875)]
    df = spark.createDataFrame(rows, "p DOUBLE, " + ", ".join(f"{c} DOUBLE" for c in curves.TIDE_SCORE_COLUMNS))
    p = {c: F.col(c) for c in curves.TIDE_SCORE_COLUMNS}
    got = [r[0] for r in df.select(curves.tide_index(F.col("p"), p)).collect()]
    assert got == pytest.approx([95.0, 100.0, 92.5])


WINDOW = "STRUCT<direction_type: STRING, direction_min_deg: DOUBLE, direction_max_deg: DOUBLE, preference_level: STRING, source: STRING>"


SWELL_WINDOWS = [
    ("SWELL", 270.0, 315.0, "PRIMARY", "t"),
    ("SWELL", 250.0, 270.0, "SECONDARY", "t"),
    ("SWELL", 315.0, 330.0, "SECONDARY", "t"),
]


def test_wind_index_blend(spark):
    df = spark.createDataFrame([(11.25, 25.0), (40.0, 40.0), (50.0, 40.0), (None, 40.0)], "d DOUBLE, s DOUBLE")
    got = [r[0] for r in df.select(curves.wind_index(F.col("d"), F.col("s"))).collect()]
    assert got[:3] == pytest.approx([10.05, 30.0, 46.0])
    assert got[3] is None


def test_surf_index_and_band(spark):
    df = spark.createDataFrame(
        [(100.0, 100.0, 100.0), (100.0, 60.0, 100.0), (20.0, 20.0, 20.0), (50.0, None, 50.0)],
        "sw DOUBLE, wi DOUBLE, ti DOUBLE",
    )
    idx = curves.surf_index(F.col("sw"), F.col("wi"), F.col("ti"))
    rows = df.select(idx.alias("i"), curves.quality_band(idx, F.col("sw"), F.col("wi"), F.col("ti")).alias("b")).collect()
    assert [r["i"] for r in rows[:3]] == pytest.approx([100.0, 90.0, 20.0])
    assert [r["b"] for r in rows] == ["EXCELLENT", "VERY_GOOD", "POOR", None]
