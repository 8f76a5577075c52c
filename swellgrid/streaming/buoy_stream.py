"""Buoy export rows as a stream, read as the wide buoy table.

The stream filters and types readings and appends them, with their place in
the export, to a table of files.  The table is deduplicated and pivoted when it
is read, so late readings, corrected positions and the order of arrival make
no difference, and nothing written is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge
from ..session import new_output_dir, prepare_session
from ..sources import buoys
from ..sources.tables import RawTables, read_stream
from .appended import append_available

ROW_KEY = ["platform_id", "observation_time", "variable"]


def buoy_stream_pivot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the buoy export into a table of readings; return its wide form.

    Called again with the same ``out_dir``, it takes up only new files.
    Readings whose time can't be parsed stay in the table with a NULL time.
    """
    prepare_session(spark)
    raw = RawTables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "buoy_stream")
    platforms = buoys.resolve_names(raw.buoy_platforms.withColumnRenamed("spot_name", "name"), raw.surf_spots).where("matched")
    source = buoys.with_file_order(read_stream(spark, data_dir, "buoy_readings", 1))
    readings = buoys.configured_readings(source, platforms)
    written = append_available(readings, out).where("observation_time IS NOT NULL")
    return buoys.buoy_pivot(merge.pick_per_key(written, ROW_KEY, F.struct("_file", "_row")))
