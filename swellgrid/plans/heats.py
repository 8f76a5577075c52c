"""Contest results jobs: round lookup, score parsing and heat results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge
from ..session import prepare_session
from ..sources import buoys
from ..sources import heat_pages as hp
from ..sources.tables import RawTables
from .publish import publish

HEAT_RESULT_COLUMNS = [
    "event_id", "heat_number", "surfer_id", "event_name", "event_date", "spot_id", "tour",
    "round", "surfer_name", "surfer_country", "heat_score", "waves_count", "best_wave_1",
    "best_wave_2",
]

HEAT_KEY = ["event_id", "heat_number", "surfer_id"]


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    prepare_session(spark)
    return RawTables(spark, data_dir)


def round_lookup_of(parsed: DataFrame) -> DataFrame:
    """Round id -> name and number per event; the last contribution wins.

    Pages are taken in fetch order and links in page order.
    """
    entries = hp.round_entries(hp.round_links(parsed))
    return merge.pick_per_key(
        entries.select(
            "event_id", "round_id", "round_name", "round_number",
            F.struct("fetched_at", "link_position", "idx").alias("_order"),
        ),
        ["event_id", "round_id"],
        F.col("_order"),
        latest=True,
    ).select("event_id", "round_id", "round_name", "round_number")


def round_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's round ids with their names and numbers."""
    return round_lookup_of(hp.distinct_pages(hp.parsed_pages(_raw(spark, data_dir).heat_pages)))


def parse_heat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers parsed from every named athlete block of every page."""
    parsed = hp.distinct_pages(hp.parsed_pages(_raw(spark, data_dir).heat_pages))
    return hp.parse_scores(hp.athlete_blocks(parsed)).select(
        "event_id", "fetched_at", F.col("heat_number_int").alias("heat_number"), "position",
        "surfer_id", "heat_score", "waves_count", "best_wave_1", "best_wave_2",
    )


@dataclass
class HeatLoad:
    results: DataFrame
    unknown_events: DataFrame


def extract_heat_results(parsed: DataFrame, spots: DataFrame) -> HeatLoad:
    """Heat results of parsed pages by event, heat and surfer.

    The round name is looked up from the page's own round links.  Events
    whose spot name matches no spot fail whole and are reported.  Per key,
    the latest fetched page wins, then the later position in the page.
    ``parsed`` is used more than once, so it should be a written table.
    """
    parsed = hp.distinct_pages(parsed)
    names = parsed.select("event_id", F.col("spot_name").alias("name")).distinct()
    resolved = buoys.resolve_names(names, spots)
    unknown = resolved.where(~F.col("matched")).select("event_id", F.col("name").alias("spot_name"))
    known = resolved.where("matched").select("event_id", F.col("name").alias("spot_name"), "spot_id")
    blocks = hp.parse_scores(hp.athlete_blocks(parsed)).join(known, ["event_id", "spot_name"], "inner")
    page_rounds = merge.pick_per_key(
        hp.round_entries(hp.round_links(parsed)).select(
            "event_id", "fetched_at", "round_id", "round_name",
            F.struct("link_position", "idx").alias("_order"),
        ),
        ["event_id", "fetched_at", "round_id"],
        F.col("_order"),
    ).select("event_id", "fetched_at", "round_id", "round_name")
    rows = blocks.join(page_rounds, ["event_id", "fetched_at", "round_id"], "left").select(
        "event_id",
        F.col("heat_number_int").alias("heat_number"),
        "surfer_id",
        "event_name",
        F.lit(None).cast("date").alias("event_date"),
        "spot_id",
        "tour",
        F.col("round_name").alias("round"),
        F.col("_name").alias("surfer_name"),
        "surfer_country",
        "heat_score",
        "waves_count",
        "best_wave_1",
        "best_wave_2",
        F.struct("fetched_at", "position").alias("_order"),
    )
    return HeatLoad(merge.pick_per_key(rows, HEAT_KEY, F.col("_order")).select(*HEAT_RESULT_COLUMNS), unknown)


def load_heats(raw: RawTables) -> HeatLoad:
    """Heat results and unknown events of all pages; each page is parsed once and written."""
    parsed = publish(raw.spark, hp.parsed_pages(raw.heat_pages), "heat_pages-parsed")
    return extract_heat_results(parsed, raw.surf_spots)


def ingest_heat_results(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Heat results extracted from results pages, latest page per key.

    Events of unknown spots are written beside them.
    """
    load = load_heats(_raw(spark, data_dir))
    if not write:
        return load.results
    publish(spark, load.unknown_events, "heat_results-unknown-events")
    return publish(spark, load.results, "heat_results")
