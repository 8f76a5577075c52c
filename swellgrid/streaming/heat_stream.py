"""Results pages as a stream, read as the heat results table.

The stream parses each page once and appends its athlete blocks and round links
to a table of files, from which results are extracted like in the batch job.  A
page fetched again with revised scores so replaces the older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.heats import HeatLoad, extract_heat_results
from ..plans.publish import publish
from ..session import new_output_dir, prepare_session
from ..sources import heat_pages
from ..sources.tables import RawTables, read_stream
from .appended import append_available


def stream_heats(spark: SparkSession, data_dir: str, out_dir: str) -> HeatLoad:
    """Take up new pages; the results of all pages so far, and the events of unknown spots."""
    parsed = append_available(heat_pages.parsed_pages(read_stream(spark, data_dir, "heat_pages")), out_dir)
    return extract_heat_results(parsed, RawTables(spark, data_dir).surf_spots)


def heat_results_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the results pages; return the heat results of all pages.

    Called again with the same ``out_dir``, it takes up only new files.
    Events of unknown spots are written as a table of their own.
    """
    prepare_session(spark)
    load = stream_heats(spark, data_dir, out_dir or new_output_dir(spark, "heat_stream"))
    publish(spark, load.unknown_events, "heat_stream-unknown-events")
    return load.results
