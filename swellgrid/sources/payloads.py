"""Decoders of landed provider payloads.

A landed batch is a table of ``(landing_file, provider, item_key,
fetched_at, payload)`` where ``payload`` is the provider's JSON text.  Each
provider has a declared schema, a validation rule and a generator:

* validation runs per payload row (narrow) and yields ``reason``, one of
  ``invalid_json``, ``missing_field`` or ``length_mismatch`` (the first that
  applies), and ``rows_submitted``, the number of rows the item decodes to;
* decoding explodes the good items into typed rows with ``posexplode`` /
  ``inline`` over the parsed arrays, so no Python runs on executors.

A failed item adds no rows; it lands in the quarantine frame instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import parse_instant, parse_wall_time_as_utc
from .schemas import FORECAST_VARIABLES, LIGHT_INSTANTS, MARINE_VARIABLES, WEATHER_VARIABLES

WEATHER_ARCHIVE_VARIABLES = [
    "temperature_2m", "precipitation", "cloud_cover", "visibility", "wind_speed_10m",
    "wind_direction_10m", "wind_gusts_10m",
]

MARINE_ARCHIVE_VARIABLES = [
    "wave_height", "wave_direction", "wave_period", "swell_wave_height",
    "swell_wave_direction", "swell_wave_period", "sea_surface_temperature",
]

HORIZONS = list(range(1, 8))

FORECAST_ARRAYS = [f"{v}_previous_day{h}" for v in FORECAST_VARIABLES for h in HORIZONS]


def _hourly_schema(variables: list[str], ints: tuple[str, ...] = (), top: str = "") -> str:
    fields = ", ".join(
        f"{v}: ARRAY<{'INT' if v in ints else 'DOUBLE'}>" for v in variables
    )
    return f"STRUCT<{top}hourly: STRUCT<time: ARRAY<STRING>, {fields}>>"


POSITION = "latitude: DOUBLE, longitude: DOUBLE, "

PAYLOAD_SCHEMAS = {
    "weather": _hourly_schema(WEATHER_VARIABLES, ("weather_code",), POSITION + "elevation: DOUBLE, "),
    "marine": _hourly_schema(MARINE_VARIABLES, (), POSITION + "elevation: DOUBLE, "),
    "forecast": _hourly_schema(FORECAST_ARRAYS, (), POSITION),
    "weather_archive": _hourly_schema(WEATHER_ARCHIVE_VARIABLES, (), POSITION),
    "marine_archive": _hourly_schema(MARINE_ARCHIVE_VARIABLES, (), POSITION),
    "daylight": (
        "STRUCT<tzid: STRING, lat: DOUBLE, lng: DOUBLE, days: ARRAY<STRUCT<date: STRING, "
        "utc_offset: STRING, day_length: INT, "
        + ", ".join(f"{c}: STRING" for c in LIGHT_INSTANTS)
        + ">>>"
    ),
    "tide_timeline": (
        "STRUCT<datum: STRING, units: STRING, timeline: ARRAY<STRUCT<time: STRING, level: DOUBLE>>>"
    ),
    "station_catalog": (
        "ARRAY<STRUCT<id: STRING, name: STRING, latitude: DOUBLE, longitude: DOUBLE, "
        "distance: DOUBLE, type: STRING, timezone: STRING, chart_datum: STRING, "
        "datums_source: STRING, source: STRUCT<name: STRING>, "
        "license: STRUCT<type: STRING, commercial_use: BOOLEAN>>>"
    ),
}

PROVIDER_ARRAYS = {
    "weather": WEATHER_VARIABLES,
    "marine": MARINE_VARIABLES,
    "forecast": FORECAST_ARRAYS,
    "weather_archive": WEATHER_ARCHIVE_VARIABLES,
    "marine_archive": MARINE_ARCHIVE_VARIABLES,
}

PROVIDERS = list(PAYLOAD_SCHEMAS)

PROVENANCE = ["provider", "item_key", "landing_file", "fetched_at"]


def _all_true(flags: list[Column]) -> Column:
    """True when every flag is true, as one array expression.

    A single ``forall`` keeps the planner's constraint inference small,
    where a chain of dozens of ``AND`` terms would make it grow very large.
    """
    return F.forall(F.array(*flags), lambda f: f)


def _rule(provider: str, j: Column) -> tuple[Column, Column, Column]:
    """(fields present, lengths agree, rows submitted) of one provider's rule."""
    if provider in PROVIDER_ARRAYS:
        time = j["hourly"]["time"]
        arrays = [j["hourly"][v] for v in PROVIDER_ARRAYS[provider]]
        n = F.size(time)
        sizes = F.array(*[F.size(a) for a in arrays])
        if provider in ("weather", "marine"):
            present_sizes = F.array(*[F.coalesce(F.size(a), n) for a in arrays])
            lengths = F.forall(present_sizes, lambda k: k == n)
            return time.isNotNull(), lengths, n.cast("long")
        present = time.isNotNull() & _all_true([a.isNotNull() for a in arrays])
        if provider == "forecast":
            lengths = F.forall(sizes, lambda k: k == n)
            return present, lengths, (n * F.lit(len(HORIZONS))).cast("long")
        shortest = F.least(n, F.array_min(sizes))
        return present, F.lit(True), shortest.cast("long")
    if provider == "daylight":
        return j["days"].isNotNull(), F.lit(True), F.size(j["days"]).cast("long")
    if provider == "tide_timeline":
        return j["timeline"].isNotNull(), F.lit(True), F.size(j["timeline"]).cast("long")
    if provider == "station_catalog":
        return j.isNotNull(), F.lit(True), F.size(j).cast("long")
    raise ValueError(f"unknown provider {provider!r}")


def has_unreadable_time(provider: str, j: Column, n: Column) -> Column:
    """Whether one of the first ``n`` observation times (daylight: dates) of an item can't be read."""
    if provider == "station_catalog":
        return F.lit(False)
    if provider == "daylight":
        times, read = j["days"]["date"], F.try_to_date
    elif provider == "tide_timeline":
        times, read = j["timeline"]["time"], parse_instant
    else:
        times, read = j["hourly"]["time"], parse_instant if provider == "forecast" else parse_wall_time_as_utc
    return F.exists(F.slice(times, F.lit(1), F.greatest(n.cast("int"), F.lit(0))), lambda t: read(t).isNull())


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value, of any size.

    The text is put in the place of a value, once in an object and once in an
    array inside it.  No text that ends its own value early, or goes on after
    it, fits both.  The parser skips the value, so none of it is copied.
    """
    options = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def parses(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(after)), "_skipped INT, _corrupt STRING", options)["_corrupt"].isNull()

    return text.isNotNull() & parses('{"value":', "}") & parses('{"value":[', "]}")


def has_root(text: Column, provider: Column) -> Column:
    """Whether the outermost value is what the provider sends: an array for catalogs, else an object."""
    return F.when(provider == "station_catalog", text.rlike(r"^\s*\[")).otherwise(text.rlike(r"^\s*\{"))


def parse_once(rows: DataFrame, schema: str) -> DataFrame:
    """Parse each payload exactly once into ``j`` plus a JSON-validity flag.

    The parsed struct is produced by a generator over a one-element array.
    Later projections read its fields many times (every array of the
    schema), and the optimizer may not inline the parser into each of them
    across a generator, so each payload text is parsed once, not once per
    field.
    """
    parsed = F.struct(
        F.from_json(F.col("payload"), schema).alias("j"),
        is_json(F.col("payload")).alias("_valid"),
        has_root(F.col("payload"), F.col("provider")).alias("_rooted"),
    )
    return rows.select(*PROVENANCE, F.explode(F.array(parsed)).alias("_p")).select(
        *PROVENANCE, F.col("_p.j").alias("j"), F.col("_p._valid").alias("_valid"), F.col("_p._rooted").alias("_rooted")
    )


def validate(batch: DataFrame, provider: str) -> DataFrame:
    """Payload rows of one provider with ``j`` (parsed), ``reason`` and ``rows_submitted``."""
    rows = batch.where(F.col("provider") == provider)
    parsed = parse_once(rows, PAYLOAD_SCHEMAS[provider])
    present, lengths, n = _rule(provider, F.col("j"))
    reason = (
        F.when(~F.col("_valid"), F.lit("invalid_json"))
        .when(~(F.col("_rooted") & F.coalesce(present, F.lit(False))), F.lit("missing_field"))
        .when(~F.coalesce(lengths, F.lit(False)), F.lit("length_mismatch"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn(
            "rows_submitted",
            F.when(F.col("reason").isNull(), F.coalesce(n, F.lit(0)).cast("long")).otherwise(F.lit(0).cast("long")),
        )
        .drop("_valid", "_rooted")
    )


@dataclass
class DecodedBatch:
    """Decoded rows and failed items in one table, so that one pass can write both.

    A failed item has one row with its ``reason`` and no values.
    ``rows_submitted`` is known once the batch is written.
    """

    table: DataFrame
    rows_submitted: int = 0

    @property
    def rows(self) -> DataFrame:
        return self.table.where(F.col("reason").isNull()).drop("reason")

    @property
    def quarantine(self) -> DataFrame:
        return self.table.where(F.col("reason").isNotNull()).select(*PROVENANCE, "reason")


def _items(batch: DataFrame, provider: str) -> DataFrame:
    """Validated items that give rows: failed ones, and good ones that are not empty."""
    return validate(batch, provider).where(F.col("reason").isNotNull() | (F.col("rows_submitted") > 0))


def _if_good(values: Column) -> Column:
    """An item's values; none if it failed, so that unnesting gives it one empty row."""
    return F.when(F.col("reason").isNull(), values)


def _spot_key() -> Column:
    return F.col("item_key").try_cast("bigint").alias("spot_id")


def _filled(arr: Column, n: Column, element: str) -> Column:
    """An absent array as an array of ``n`` NULLs, so zipping keeps every row."""
    return F.coalesce(arr, F.array_repeat(F.lit(None).cast(element), n))


def _zipped(hourly: Column, names: list[str], n: Column, ints: tuple[str, ...] = ()) -> Column:
    """Array of per-position structs ``(time, <names>...)``, cut to ``n`` positions.

    Zipping before exploding keeps each output row to its own elements,
    instead of carrying every parsed array through the generator.
    """
    arrays = [F.slice(hourly["time"], 1, n).alias("time")] + [
        F.slice(_filled(hourly[v], n, "int" if v in ints else "double"), 1, n).alias(v)
        for v in names
    ]
    return F.arrays_zip(*arrays)


def decode_hourly(batch: DataFrame, provider: str) -> DecodedBatch:
    """Weather or marine payloads -> one row per spot and hour.

    Times are wall times read as UTC (an offset is discarded); an absent
    variable gives NULLs; coordinates and elevation come from the payload.
    """
    items = _items(batch, provider)
    names = PROVIDER_ARRAYS[provider]
    h = F.col("j.hourly")
    zipped = _zipped(h, names, F.size(h["time"]), ("weather_code",))
    exploded = items.select(
        *PROVENANCE, "reason",
        F.col("j.latitude").alias("latitude"),
        F.col("j.longitude").alias("longitude"),
        F.col("j.elevation").alias("elevation"),
        F.inline_outer(_if_good(zipped)),
    )
    rows = exploded.select(
        _spot_key(),
        parse_wall_time_as_utc(F.col("time")).alias("observation_time"),
        "latitude", "longitude", "elevation", *names, *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def decode_forecast(batch: DataFrame) -> DecodedBatch:
    """Forecast-vintage payloads -> one row per spot, hour and horizon 1..7.

    Times carrying an offset or 'Z' are converted to UTC.
    """
    items = _items(batch, "forecast")
    h = F.col("j.hourly")
    zipped = _zipped(h, FORECAST_ARRAYS, F.size(h["time"]))
    per_hour = items.select(
        *PROVENANCE, "reason",
        F.col("j.latitude").alias("latitude"),
        F.col("j.longitude").alias("longitude"),
        F.inline_outer(_if_good(zipped)),
    )
    horizon_rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("forecast_horizon_days"),
                *[F.col(f"{v}_previous_day{k}").alias(v) for v in FORECAST_VARIABLES],
            )
            for k in HORIZONS
        ]
    )
    rows = per_hour.select(
        _spot_key(),
        parse_instant(F.col("time")).alias("observation_time"),
        "latitude", "longitude", F.inline_outer(_if_good(horizon_rows)), *PROVENANCE, "reason",
    ).select(
        "spot_id", "observation_time", "forecast_horizon_days", "latitude", "longitude",
        *FORECAST_VARIABLES, *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def decode_daylight(batch: DataFrame) -> DecodedBatch:
    """Daylight payloads -> one row per spot and local date."""
    items = _items(batch, "daylight")
    exploded = items.select(*PROVENANCE, "reason", "j", F.inline_outer(_if_good(F.col("j.days"))))
    rows = exploded.select(
        _spot_key(),
        F.try_to_date(F.col("date")).alias("observation_date"),
        F.col("j.tzid").alias("timezone"),
        F.col("utc_offset"),
        F.col("j.lat").alias("latitude"),
        F.col("j.lng").alias("longitude"),
        *[parse_instant(F.col(c)).alias(c) for c in LIGHT_INSTANTS],
        F.col("day_length").alias("day_length_seconds"),
        *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def decode_tide_timeline(batch: DataFrame) -> DecodedBatch:
    """Tide timelines -> one row per station and sample time."""
    items = _items(batch, "tide_timeline")
    exploded = items.select(*PROVENANCE, "reason", "j", F.inline_outer(_if_good(F.col("j.timeline"))))
    rows = exploded.select(
        F.col("item_key").alias("tide_station_id"),
        parse_instant(F.col("time")).alias("observation_time"),
        F.col("level").alias("water_level_m"),
        F.col("j.datum").alias("datum"),
        F.col("j.units").alias("units"),
        *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def decode_station_catalog(batch: DataFrame) -> DecodedBatch:
    """Station catalogs -> one candidate row per array element, with position."""
    items = _items(batch, "station_catalog")
    exploded = items.select(*PROVENANCE, "reason", F.posexplode_outer(_if_good(F.col("j"))).alias("position", "c"))
    rows = exploded.select(
        _spot_key(),
        F.col("position").cast("int").alias("position"),
        F.col("c.id").alias("tide_station_id"),
        F.col("c.name").alias("station_name"),
        F.col("c.latitude").alias("latitude"),
        F.col("c.longitude").alias("longitude"),
        F.col("c.distance").alias("distance_to_spot_km"),
        F.col("c.source.name").alias("source"),
        F.col("c.license.type").alias("license"),
        F.col("c.license.commercial_use").alias("commercial_use"),
        F.col("c.type").alias("station_type"),
        F.col("c.timezone").alias("timezone"),
        F.col("c.chart_datum").alias("chart_datum"),
        F.col("c.datums_source").alias("datums_source"),
        *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def decode_archive(batch: DataFrame, provider: str) -> DecodedBatch:
    """Archive payloads -> rows zipped by position up to the shortest array.

    Times are wall times read as UTC; coordinates are not taken from the
    payload (the spot table supplies them).
    """
    items = _items(batch, provider)
    names = PROVIDER_ARRAYS[provider]
    h = F.col("j.hourly")
    shortest = F.least(F.size(h["time"]), F.array_min(F.array(*[F.size(h[v]) for v in names])))
    exploded = items.select(*PROVENANCE, "reason", F.inline_outer(_if_good(_zipped(h, names, shortest))))
    rows = exploded.select(
        _spot_key(),
        parse_wall_time_as_utc(F.col("time")).alias("observation_time"),
        *names, *PROVENANCE, "reason",
    )
    return DecodedBatch(rows)


def latest_catalogs(batch: DataFrame) -> DataFrame:
    """The latest station-catalog payload row per spot (ties to the greater file)."""
    cat = batch.where(F.col("provider") == "station_catalog")
    best = cat.groupBy("item_key").agg(
        F.max_by(F.struct(*cat.columns), F.struct("fetched_at", "landing_file")).alias("r")
    )
    return best.select("r.*")
