"""Scoring curves and composite indices as Column expressions.

Every curve is linear between (input, score) knots taken from the spot's
parameter columns; thresholds are never literals.  The first matching
segment wins and upper bounds are inclusive.  A NULL input gives NULL.
Divisions use ``try_divide`` so two equal knots give NULL rather than an
ANSI error, exactly like a SQL ``NULLIF(denominator, 0)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Knot = tuple[Column | float, float]


def _null() -> Column:
    return F.lit(None).cast("double")


def _c(v: Column | float) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def _lerp(x: Column, x0: Column | float, y0: float, x1: Column | float, y1: float) -> Column:
    """Score on the segment (x0, y0) -> (x1, y1)."""
    if y1 == y0:
        return F.lit(float(y0))
    t = F.try_divide(x - _c(x0), _c(x1) - _c(x0))
    return F.lit(float(y0)) + t * F.lit(float(y1 - y0))


def knot_curve(
    x: Column,
    knots: Sequence[Knot],
    above: Column | float,
    below: Column | float | None = None,
    head: tuple[Column, Column] | None = None,
) -> Column:
    """Piecewise-linear curve over ``knots``.

    ``below`` is the score at or below the first knot; ``head`` replaces it
    with an explicit first branch ``(condition, value)``.  ``above`` is the
    score beyond the last knot.  NULL input gives NULL.
    """
    expr = F.when(x.isNull(), _null())
    if head is not None:
        expr = expr.when(head[0], head[1])
    elif below is not None:
        expr = expr.when(x <= _c(knots[0][0]), _c(below))
    for (x0, y0), (x1, y1) in zip(knots, knots[1:]):
        expr = expr.when(x <= _c(x1), _lerp(x, x0, y0, x1, y1))
    return expr.otherwise(_c(above))


def clamp_upper_first(v: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """greatest(lo, least(hi, v)): a NULL ``v`` becomes ``hi``."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), v))


def clamp_lower_first(v: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """least(hi, greatest(lo, v)): a NULL ``v`` becomes ``lo``."""
    return F.least(F.lit(hi), F.greatest(F.lit(lo), v))


def wind_speed_index(speed: Column, p: dict[str, Column]) -> Column:
    """Falling curve: 100 up to the optimal maximum, 0 beyond the extreme."""
    return knot_curve(
        speed,
        [
            (p["wind_optimal_max_kmh"], 100.0),
            (p["wind_very_good_max_kmh"], 80.0),
            (p["wind_good_max_kmh"], 40.0),
            (p["wind_poor_max_kmh"], 10.0),
            (p["wind_extreme_kmh"], 0.0),
        ],
        below=100.0,
        above=0.0,
    )


def _peaked(x: Column, low: Column, low_score: float, knots: Sequence[Knot], tail: Column) -> Column:
    """Peaked curve with a rising first segment from (0, 0) and a hyperbolic tail.

    The first segment uses a strict bound and floors the input at 0.  The
    result is capped at 100 then floored at 0, so all-NULL thresholds give 100.
    """
    head = (x < low, F.try_divide(F.lit(low_score) * F.greatest(F.lit(0.0), x), low))
    curve = knot_curve(x, [(low, low_score), *knots], above=tail, head=head)
    return F.when(x.isNull(), _null()).otherwise(clamp_upper_first(curve))


def swell_height_index(height: Column, p: dict[str, Column]) -> Column:
    lo, hi = p["swell_height_optimal_min_m"], p["swell_height_optimal_max_m"]
    mid = (lo + hi) / F.lit(2.0)
    extreme = p["swell_height_extreme_min_m"]
    return _peaked(
        height,
        p["swell_height_low_max_m"],
        30.0,
        [(lo, 65.0), (mid, 100.0), (hi, 65.0), (p["swell_height_large_min_m"], 45.0), (extreme, 10.0)],
        F.try_divide(F.lit(10.0) * extreme, height),
    )


def swell_period_index(period: Column, p: dict[str, Column]) -> Column:
    lo, hi = p["period_optimal_min_s"], p["period_optimal_max_s"]
    mid = (lo + hi) / F.lit(2.0)
    too_long = p["period_too_long_s"]
    return _peaked(
        period,
        p["period_too_short_s"],
        30.0,
        [(lo, 65.0), (mid, 100.0), (hi, 65.0), (too_long, 45.0)],
        F.try_divide(F.lit(45.0) * too_long, period),
    )


def size_index(wave_height: Column, p: dict[str, Column]) -> Column:
    """Plateau curve on total wave height; 20 when small, 0 when extreme."""
    return knot_curve(
        wave_height,
        [
            (p["size_too_small_max_m"], 20.0),
            (p["size_ideal_min_m"], 100.0),
            (p["size_ideal_max_m"], 100.0),
            (p["size_large_min_m"], 60.0),
            (p["size_extreme_min_m"], 0.0),
        ],
        below=20.0,
        above=0.0,
    )


TIDE_SCORE_COLUMNS = [
    "tide_low_score", "tide_low_mid_score", "tide_mid_score", "tide_high_mid_score",
    "tide_high_score",
]


def tide_index(position: Column, p: dict[str, Column]) -> Column:
    """Interpolate the five per-spot tide scores at positions 0, .25, .5, .75, 1."""
    scores = [p[c] for c in TIDE_SCORE_COLUMNS]
    any_null = position.isNull()
    for s in scores:
        any_null = any_null | s.isNull()
    steps = [0.0, 0.25, 0.5, 0.75, 1.0]
    expr = None
    for i in range(4):
        x0, x1 = steps[i], steps[i + 1]
        seg = scores[i] + ((position - F.lit(x0)) / F.lit(0.25)) * (scores[i + 1] - scores[i])
        if i < 3:
            expr = F.when(position <= F.lit(x1), seg) if expr is None else expr.when(position <= F.lit(x1), seg)
        else:
            expr = expr.otherwise(seg)
    return F.when(any_null, _null()).otherwise(clamp_lower_first(expr))


def tide_position(level: Column, prev_level: Column, next_level: Column) -> Column:
    """Level scaled into [0, 1] between the surrounding turning levels.

    NULL when the level or either bound is missing, or the bounds are equal.
    """
    lo = F.least(prev_level, next_level)
    hi = F.greatest(prev_level, next_level)
    bad = level.isNull() | prev_level.isNull() | next_level.isNull() | (hi <= lo)
    return F.when(bad, _null()).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(level - lo, hi - lo)))
    )


def wind_base(direction_score: Column, speed_score: Column) -> Column:
    return F.lit(0.60) * direction_score + F.lit(0.40) * speed_score


def wind_index(direction_score: Column, speed_score: Column) -> Column:
    """Blend with a penalty: x0.60 when both parts are below 30, x0.75 below 50."""
    base = wind_base(direction_score, speed_score)
    blended = (
        F.when((direction_score < 30) & (speed_score < 30), base * F.lit(0.60))
        .when((direction_score < 50) & (speed_score < 50), base * F.lit(0.75))
        .otherwise(base)
    )
    return F.when(
        direction_score.isNull() | speed_score.isNull(), _null()
    ).otherwise(clamp_upper_first(blended))


def swell_index(height_score: Column, period_score: Column, direction_score: Column) -> Column:
    return (
        F.lit(0.50) * height_score + F.lit(0.25) * period_score + F.lit(0.25) * direction_score
    )


def surf_index(swell: Column, wind: Column, tide: Column) -> Column:
    """0.60 swell + 0.25 wind + 0.15 tide in [0, 100]; NULL if any part is NULL."""
    blend = swell * F.lit(0.60) + wind * F.lit(0.25) + tide * F.lit(0.15)
    return F.when(swell.isNull() | wind.isNull() | tide.isNull(), _null()).otherwise(
        clamp_lower_first(blend)
    )


def quality_band(index: Column, swell: Column, wind: Column, tide: Column) -> Column:
    """Five bands; EXCELLENT also needs swell >= 75, wind >= 70 and tide >= 50.

    A NULL index gives NULL; used for hours and for daily means alike.
    """
    return (
        F.when(index.isNull(), F.lit(None).cast("string"))
        .when(
            (index >= 85) & (swell >= 75) & (wind >= 70) & (tide >= 50), F.lit("EXCELLENT")
        )
        .when(index >= 70, F.lit("VERY_GOOD"))
        .when(index >= 50, F.lit("GOOD"))
        .when(index >= 30, F.lit("FAIR"))
        .otherwise(F.lit("POOR"))
    )


def threshold_columns(prefix: str = "") -> dict[str, Column]:
    """Map of parameter name -> Column for a row carrying the parameters."""
    from ..sources.schemas import THRESHOLD_COLUMNS

    return {c: F.col(f"{prefix}{c}") for c in THRESHOLD_COLUMNS}
