"""Landed weather payloads as a stream, read as the merged weather table.

The stream decodes and validates payloads like the batch load and appends the
rows, and the failed items with their reasons, to a table of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.ingest import LoadResult, merge_latest
from ..plans.publish import publish
from ..session import new_output_dir, prepare_session
from ..sources import payloads
from ..sources.tables import RawTables, read_stream
from .appended import append_available


def stream_weather(spark: SparkSession, data_dir: str, out_dir: str) -> LoadResult:
    """Take up new payload files; the weather table with all of them merged, and the failed items."""
    decoded = payloads.decode_hourly(read_stream(spark, data_dir, "feed_payloads"), "weather")
    written = payloads.DecodedBatch(append_available(decoded.table, out_dir))
    target = RawTables(spark, data_dir).weather_hourly.drop("id")
    return merge_latest(target, written, ["spot_id", "observation_time"])


def weather_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed weather payloads into the weather table of ``data_dir``; return the merged table.

    Called again with the same ``out_dir``, it takes up only new files.
    Failed items are written as a table of their own.
    """
    prepare_session(spark)
    load = stream_weather(spark, data_dir, out_dir or new_output_dir(spark, "weather_stream"))
    publish(spark, load.quarantine, "weather_stream-quarantine")
    return load.table
