"""Data-quality jobs over the raw tables and the marts.

Each ``check_*`` job returns its violations; ``quality_report`` evaluates
every rule, reports each with its violation count (0 when clean) and keeps
going after a failing rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as q
from ..session import prepare_session
from ..sources import buoys
from ..sources.tables import RawTables
from .publish import publish
from .registry import load_buoys
from .runs import finish_run
from .surf import DEFAULT_AS_OF, SurfModel

NOT_NULL_RULES = {
    "weather_hourly": (["spot_id", "observation_time"], "id"),
    "marine_hourly": (["spot_id", "observation_time"], "id"),
    "tide_samples": (["tide_station_id", "observation_time"], "id"),
    "daylight_days": (["spot_id", "observation_date"], "id"),
    "tide_stations": (
        ["tide_station_id", "spot_id", "station_name", "latitude", "longitude", "distance_to_spot_km"],
        "tide_station_id",
    ),
}

UNIQUE_RULES = [
    ("tide_stations", "tide_station_id"),
    ("buoy_platforms", "platform_id"),
    ("weather_hourly", "id"),
    ("marine_hourly", "id"),
    ("tide_samples", "id"),
]

GRAIN_RULES = {
    "weather_hourly": ["spot_id", "observation_time"],
    "marine_hourly": ["spot_id", "observation_time"],
    "forecast_vintages": ["spot_id", "observation_time", "forecast_horizon_days"],
    "buoy_readings": ["platform_id", "time", "variable"],
}

RELATIONSHIP_RULES = [
    ("weather_hourly", "spot_id", "surf_spots", "spot_id"),
    ("marine_hourly", "spot_id", "surf_spots", "spot_id"),
    ("daylight_days", "spot_id", "surf_spots", "spot_id"),
    ("tide_stations", "spot_id", "surf_spots", "spot_id"),
    ("spot_thresholds", "spot_id", "surf_spots", "spot_id"),
    ("tide_samples", "tide_station_id", "tide_stations", "tide_station_id"),
    ("buoy_readings", "platform_id", "buoy_platforms", "platform_id"),
]

# Accepted values of the enumerations, by field.
ACCEPTED_VALUES = {
    "direction_type": ["SWELL", "WIND"],
    "preference_level": ["PRIMARY", "SECONDARY"],
    "break_type": ["BEACH_BREAK", "REEF_BREAK", "POINT_BREAK"],
    "tide_phase": ["RISING", "FALLING", "STABLE", "UNKNOWN"],
}


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    prepare_session(spark)
    return RawTables(spark, data_dir)


def not_null_checks(raw: RawTables) -> DataFrame:
    parts = [
        q.not_null_violations(getattr(raw, t), t, cols, F.col(key))
        for t, (cols, key) in NOT_NULL_RULES.items()
    ]
    return q.union_all(parts)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw tables with a NULL in a required column."""
    return not_null_checks(_raw(spark, data_dir))


def unique_checks(raw: RawTables) -> DataFrame:
    return q.union_all([q.unique_violations(getattr(raw, t), t, c) for t, c in UNIQUE_RULES])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier values that occur more than once where they must be unique."""
    return unique_checks(_raw(spark, data_dir))


def grain_checks(raw: RawTables) -> DataFrame:
    return q.union_all([q.grain_violations(getattr(raw, t), t, k) for t, k in GRAIN_RULES.items()])


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite keys that repeat where a table must have one row per key."""
    return grain_checks(_raw(spark, data_dir))


def relationship_checks(raw: RawTables) -> DataFrame:
    return q.union_all(
        [
            q.relationship_violations(getattr(raw, c), c, col, getattr(raw, p), pcol)
            for c, col, p, pcol in RELATIONSHIP_RULES
        ]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL parent key has no parent row."""
    return relationship_checks(_raw(spark, data_dir))


def accepted_value_checks(raw: RawTables, station_tides: DataFrame) -> DataFrame:
    windows = raw.surf_spots.select(F.inline("direction_windows"))
    parts = [
        q.accepted_value_violations(F.col("direction_type"), windows, "direction_type",
                                    ACCEPTED_VALUES["direction_type"]),
        q.accepted_value_violations(F.col("preference_level"), windows, "preference_level",
                                    ACCEPTED_VALUES["preference_level"]),
        q.accepted_value_violations(F.col("break_profile.break_type"), raw.surf_spots, "break_type",
                                    ACCEPTED_VALUES["break_type"]),
        q.accepted_value_violations(F.col("tide_phase"), station_tides, "tide_phase",
                                    ACCEPTED_VALUES["tide_phase"]),
    ]
    return q.union_all(parts)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumeration values outside their accepted lists, with occurrence counts."""
    m = SurfModel(spark, data_dir)
    return accepted_value_checks(m.raw, m.station_tides)


# Kinds of possible values, and the columns of each table that must hold them.
POSSIBLE = {
    "angle": lambda c: c.between(0, 360),
    "height": lambda c: c >= 0,
    "period": lambda c: c > 0,
    "position": lambda c: c.between(0, 1),
    "index": lambda c: c.between(0, 100),
}

RANGE_RULES = {
    "marine_hourly": {
        "wave_direction": "angle", "swell_wave_direction": "angle", "wave_height": "height",
        "swell_wave_height": "height", "wave_period": "period", "swell_wave_period": "period",
    },
    "weather_hourly": {"wind_direction_10m": "angle"},
    "surf_spots": {"break_orientation_deg": "angle"},
    "buoy_pivot": {
        "mean_wave_direction_deg": "angle",
        "significant_wave_height_m": "height", "average_upper_third_wave_height_m": "height",
        "maximum_wave_height_zero_crossing_m": "height", "estimated_maximum_wave_height_m": "height",
        "generic_significant_wave_height_m": "height",
        "peak_wave_period_s": "period", "mean_wave_period_s": "period",
        "average_upper_third_wave_period_s": "period", "generic_average_wave_period_s": "period",
    },
    "tide_position_index": {"tide_position": "position", "tide_index": "index"},
}


def _out_of_range(df: DataFrame, table: str, row_key: F.Column) -> DataFrame:
    rules = {c: POSSIBLE[kind](F.col(c)) for c, kind in RANGE_RULES[table].items()}
    return q.range_violations(df, table, rules, row_key)


def _range_counts(table: str) -> dict[str, F.Column]:
    """Conditions that impossible values of a table meet, by rule."""
    return {
        f"range:{table}.{c}": F.col(c).isNotNull() & ~POSSIBLE[kind](F.col(c))
        for c, kind in RANGE_RULES[table].items()
    }


def _orientations(raw: RawTables) -> DataFrame:
    return raw.surf_spots.select("spot_id", "break_profile.break_orientation_deg")


def range_checks(raw: RawTables, pivot: DataFrame) -> DataFrame:
    buoy_key = F.concat_ws("|", F.col("platform_id"), F.col("observation_time").cast("string"))
    return q.union_all(
        [
            _out_of_range(raw.marine_hourly, "marine_hourly", F.col("id")),
            _out_of_range(raw.weather_hourly, "weather_hourly", F.col("id")),
            _out_of_range(_orientations(raw), "surf_spots", F.col("spot_id")),
            _out_of_range(pivot, "buoy_pivot", buoy_key),
        ]
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marine, weather, spot, buoy and tide score values outside their possible ranges."""
    m = SurfModel(spark, data_dir)
    ranges = range_checks(m.raw, buoys.buoy_pivot(load_buoys(m.raw).rows))
    return ranges.unionByName(tide_score_checks(m.scored_hours))


def tide_score_checks(scored: DataFrame) -> DataFrame:
    """Tide positions outside [0, 1] and tide indexes outside [0, 100]."""
    key = F.concat_ws("|", "spot_id", F.col("observation_time").cast("string"))
    return _out_of_range(scored, "tide_position_index", key)


def check_one_active_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry spots whose number of active stations is not one."""
    return q.one_active_violations(_raw(spark, data_dir).tide_stations)


def check_station_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of station windows at one spot whose validity periods overlap."""
    return q.overlapping_windows(_raw(spark, data_dir).tide_stations)


def check_valid_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose validity start is not before its end."""
    return q.invalid_periods(_raw(spark, data_dir).tide_stations)


def quality_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every rule over the raw tables with its violation count and pass flag.

    The report is written, and beside it the status of the run: failed if any rule failed.
    """
    report = publish(spark, quality_report_of(SurfModel(spark, data_dir)), "quality-report")
    finish_run(spark, "quality-report", report.where(~F.col("passed")).count(), strict, rules=report.count())
    return report


def key_rule_counts(df: DataFrame, table: str, unique: list[str], grains: list[list[str]], parents: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of all key rules of one table, from one scan and one grouping.

    Every rule's key is a grouping set.  A key that repeats breaks a rule of
    uniqueness or grain; a key of ``parents`` (column -> its known values)
    that is not among them breaks a relationship.
    """
    sets = [[c] for c in dict.fromkeys([*unique, *parents])] + grains
    columns = list(dict.fromkeys(c for keys in sets for c in keys))
    level = lambda keys: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
    groups = df.select(*columns).groupingSets([[F.col(c) for c in keys] for keys in sets], *columns).agg(F.grouping_id().alias("_level"), F.count("*").alias("_rows"))
    known = groups
    for c, values in parents.items():
        found = values.select(F.col(values.columns[0]).alias(c)).where(F.col(c).isNotNull()).distinct().withColumn(f"_{c}_known", F.lit(True))
        known = known.join(found, c, "left")
    at = lambda keys: F.col("_level") == level(keys)
    rules = {f"unique:{table}.{c}": at([c]) & F.col(c).isNotNull() & (F.col("_rows") > 1) for c in unique}
    rules |= {f"grain:{table}": at(keys) & (F.col("_rows") > 1) for keys in grains}
    rules |= {f"relationships:{table}.{c}": at([c]) & F.col(c).isNotNull() & F.col(f"_{c}_known").isNull() for c in parents}
    return row_rule_counts(known, rules)


def row_rule_counts(df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """Violation counts of several row rules of one table in a single pass.

    ``rules`` maps a rule name to the condition a violating row meets; the
    table is scanned once and every rule is a ``count_if`` of that scan.
    """
    names = list(rules)
    counts = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"_r{i}") for i, n in enumerate(names)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
                    for i, n in enumerate(names)
                ]
            )
        )
    )


def quality_report_of(m: SurfModel) -> DataFrame:
    """The rule set evaluated over the tables of ``m``; every rule is reported.

    Row rules (not-null and ranges) of a table share one scan of it, and so
    do its key rules (unique, grain, relationships).  A failing rule
    never stops the others: each is a count in one result.
    """
    spark = m.spark
    raw = m.raw
    parts: list[DataFrame] = []

    row_rules: dict[str, dict[str, F.Column]] = {}
    for t, (cols, _key) in NOT_NULL_RULES.items():
        row_rules.setdefault(t, {}).update({f"not_null:{t}.{c}": F.col(c).isNull() for c in cols})
    for t in ("marine_hourly", "weather_hourly"):
        row_rules[t].update(_range_counts(t))
    for t, rules in row_rules.items():
        parts.append(row_rule_counts(getattr(raw, t), rules))
    computed = {"surf_spots": _orientations(raw), "buoy_pivot": buoys.buoy_pivot(load_buoys(raw).rows), "tide_position_index": m.scored_hours}
    for t, df in computed.items():
        parts.append(row_rule_counts(df, _range_counts(t)))

    def counted(violations: DataFrame, rule: F.Column) -> DataFrame:
        return violations.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("violations"))

    keyed = dict.fromkeys([t for t, _c in UNIQUE_RULES] + list(GRAIN_RULES) + [t for t, *_parent in RELATIONSHIP_RULES])
    for t in keyed:
        parents = {c: getattr(raw, p).select(pc) for child, c, p, pc in RELATIONSHIP_RULES if child == t}
        parts.append(key_rule_counts(getattr(raw, t), t, [c for u, c in UNIQUE_RULES if u == t], [GRAIN_RULES[t]] if t in GRAIN_RULES else [], parents))
    parts.append(counted(accepted_value_checks(raw, m.station_tides_written), F.concat(F.lit("accepted:"), "field")))
    parts.append(counted(q.one_active_violations(raw.tide_stations), F.lit("one_active_station")))
    parts.append(counted(q.overlapping_windows(raw.tide_stations), F.lit("station_overlap")))
    parts.append(counted(q.invalid_periods(raw.tide_stations), F.lit("valid_period")))

    rules = (
        [f"not_null:{t}.{c}" for t, (cols, _k) in NOT_NULL_RULES.items() for c in cols]
        + [f"unique:{t}.{c}" for t, c in UNIQUE_RULES]
        + [f"grain:{t}" for t in GRAIN_RULES]
        + [f"relationships:{c}.{col}" for c, col, _p, _pc in RELATIONSHIP_RULES]
        + [f"accepted:{f}" for f in ACCEPTED_VALUES]
        + [f"range:{t}.{c}" for t, columns in RANGE_RULES.items() for c in columns]
        + ["one_active_station", "station_overlap", "valid_period"]
    )
    rule_table = spark.createDataFrame([(r,) for r in rules], "rule STRING")
    counts = q.union_all([p.select("rule", F.col("violations").cast("long")) for p in parts])
    totals = counts.groupBy("rule").agg(F.sum("violations").alias("violations"))
    report = rule_table.join(totals, "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )
    return report.withColumn("passed", F.col("violations") == 0)


def tide_null_faults(hourly: DataFrame) -> DataFrame:
    """Rows whose tide level, position and index disagree on NULL."""
    lvl, pos, idx = F.col("water_level_m"), F.col("tide_position"), F.col("tide_index")
    bad = (lvl.isNull() & (pos.isNotNull() | idx.isNotNull())) | (pos.isNull() != idx.isNull())
    return hourly.where(bad).select("spot_id", "observation_time", "water_level_m", "tide_position", "tide_index")


def check_tide_nulls(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly mart rows whose tide level, position and index disagree on NULL."""
    return tide_null_faults(SurfModel(spark, data_dir, as_of).hourly_mart)


def daily_count_faults(daily: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Days whose band counts miss ``scored_hours`` or whose least, mean and greatest index are out of order."""
    bands = [f"{band}_hours" for band in ("excellent", "very_good", "good", "fair", "poor")]
    rises = [F.col("surf_index_min") <= F.col("surf_index_avg") + tolerance, F.col("surf_index_avg") <= F.col("surf_index_max") + tolerance]
    bad = (sum(map(F.col, bands)) != F.col("scored_hours")) | ~rises[0] | ~rises[1]
    return daily.where(bad).select("spot_id", "local_date", "scored_hours", *bands, "surf_index_min", "surf_index_avg", "surf_index_max")


def check_daily_counts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily mart rows whose counts or index range contradict themselves."""
    return daily_count_faults(SurfModel(spark, data_dir, as_of).daily_mart)


def published_day_faults(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Lit hours that a published day lacks, and published hours without surfable light.

    ``published`` has ``spot_id``, ``local_date``, ``observation_time`` and
    ``is_surfable_light``; a day with any row there is published.
    """
    hours = published.select("spot_id", "observation_time").distinct()
    days = published.select("spot_id", "local_date").distinct()
    missing = expected.join(days, ["spot_id", "local_date"], "left_semi").join(hours, ["spot_id", "observation_time"], "left_anti")
    unlit = published.where(~F.col("is_surfable_light"))
    columns = ["spot_id", "local_date", "observation_time"]
    return missing.select(*columns, F.lit("missing").alias("problem")).unionByName(unlit.select(*columns, F.lit("unlit").alias("problem")).distinct())


def check_complete_days(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Faults of the published days: expected hours that are missing, and hours outside surfable light."""
    m = SurfModel(spark, data_dir, as_of)
    return published_day_faults(m.hourly_mart, m.expected_hours)
