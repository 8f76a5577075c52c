"""Scoring of conditions hours: parameters, directions, wind, swell, tide
and the overall surf index.

All scores are Column expressions over columns already on the row: the
spot's parameters arrive through one join on ``spot_id`` and its direction
geometry rides along from the conditions model, so scoring is a narrow
projection that stays inside whole-stage code generation (the window-array
lambdas excepted; they loop over two or three elements).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import angles, curves
from ..sources.schemas import THRESHOLD_COLUMNS

# Parameters published with every scored hour, in order.
PARAMETER_COLUMNS = [
    "tide_preference",
    "period_too_short_s", "period_optimal_min_s", "period_optimal_max_s", "period_too_long_s",
    "period_very_good_min_s", "period_very_good_max_s",
    "wind_optimal_max_kmh", "wind_very_good_max_kmh", "wind_good_max_kmh", "wind_poor_max_kmh",
    "wind_extreme_kmh",
    "swell_height_low_max_m", "swell_height_good_min_m", "swell_height_optimal_min_m",
    "swell_height_optimal_max_m", "swell_height_large_min_m", "swell_height_extreme_min_m",
    "size_too_small_max_m", "size_ideal_min_m", "size_ideal_max_m", "size_large_min_m",
    "size_extreme_min_m",
    "tide_low_score", "tide_low_mid_score", "tide_mid_score", "tide_high_mid_score",
    "tide_high_score",
]

# Scores computed for every hour, in published order.
SCORE_COLUMNS = [
    "preferred_swell_direction_score", "preferred_wind_direction_score",
    "wind_speed_index", "wind_direction_index", "wind_base", "wind_index",
    "swell_height_index", "swell_period_index", "calculated_swell_direction_index",
    "size_index", "swell_index",
    "prev_turning_time", "prev_turning_level", "next_turning_time", "next_turning_level",
    "tide_position", "tide_index", "surf_index", "surf_quality_band",
    "last_reliable_tide_observation_time",
]

# Columns that depend on a spot's tides at other hours.
TIDE_HISTORY_COLUMNS = [
    "prev_turning_time", "prev_turning_level", "next_turning_time", "next_turning_level",
    "last_reliable_tide_observation_time",
]

WIND_DIRECTION_DEFAULT = 40.0
SWELL_DIRECTION_DEFAULT = 0.0


def attach_parameters(conditions: DataFrame, thresholds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join the spot's scoring parameters and add its tide preference.

    Spots without a parameter row are dropped.
    """
    params = thresholds.select("spot_id", *THRESHOLD_COLUMNS)
    pref = profiles.select("spot_id", "tide_preference")
    return conditions.join(params, "spot_id", "inner").join(pref, "spot_id", "left")


def with_direction_scores(df: DataFrame) -> DataFrame:
    swell_dir, wind_dir = F.col("swell_direction_deg"), F.col("wind_direction_deg")
    preferred = df.withColumns(
        {
            "preferred_swell_direction_score": angles.preferred_direction_score(
                swell_dir, F.col("swell_geometry")
            ),
            "preferred_wind_direction_score": angles.preferred_direction_score(
                wind_dir, F.col("wind_geometry")
            ),
        }
    )
    return preferred.withColumns(
        {
            "wind_direction_index": angles.direction_index(
                wind_dir, F.col("preferred_wind_direction_score"), WIND_DIRECTION_DEFAULT
            ),
            "calculated_swell_direction_index": angles.direction_index(
                swell_dir, F.col("preferred_swell_direction_score"), SWELL_DIRECTION_DEFAULT
            ),
        }
    )


def with_wind_scores(df: DataFrame) -> DataFrame:
    p = curves.threshold_columns()
    d, s = F.col("wind_direction_index"), F.col("wind_speed_index")
    speed = df.withColumn("wind_speed_index", curves.wind_speed_index(F.col("wind_speed_kmh"), p))
    return speed.withColumns({"wind_base": curves.wind_base(d, s), "wind_index": curves.wind_index(d, s)})


def with_swell_scores(df: DataFrame) -> DataFrame:
    p = curves.threshold_columns()
    parts = df.withColumns(
        {
            "swell_height_index": curves.swell_height_index(F.col("swell_height_m"), p),
            "swell_period_index": curves.swell_period_index(F.col("swell_period_s"), p),
            "size_index": curves.size_index(F.col("wave_height_m"), p),
        }
    )
    return parts.withColumn(
        "swell_index",
        curves.swell_index(
            F.col("swell_height_index"),
            F.col("swell_period_index"),
            F.col("calculated_swell_direction_index"),
        ),
    )


def with_tide_scores(df: DataFrame) -> DataFrame:
    """Tide position and tide index of hours that carry their turning bounds."""
    p = curves.threshold_columns()
    position = curves.tide_position(
        F.col("water_level_m"), F.col("prev_turning_level"), F.col("next_turning_level")
    )
    return df.withColumn("tide_position", position).withColumn(
        "tide_index", curves.tide_index(F.col("tide_position"), p)
    )


def with_surf_index(df: DataFrame) -> DataFrame:
    sw, wi, ti = F.col("swell_index"), F.col("wind_index"), F.col("tide_index")
    return df.withColumn("surf_index", curves.surf_index(sw, wi, ti)).withColumn(
        "surf_quality_band", curves.quality_band(F.col("surf_index"), sw, wi, ti)
    )


def with_scores(df: DataFrame) -> DataFrame:
    """All scores of hours that carry parameters, geometry and turning bounds."""
    return with_surf_index(with_tide_scores(with_swell_scores(with_wind_scores(with_direction_scores(df)))))


def with_last_reliable_tide(df: DataFrame) -> DataFrame:
    """Latest hour of the spot, over all history, whose tide index is known."""
    from pyspark.sql import Window

    w = Window.partitionBy("spot_id")
    return df.withColumn(
        "last_reliable_tide_observation_time",
        F.max(F.when(F.col("tide_index").isNotNull(), F.col("observation_time"))).over(w),
    )
