"""Raw tide samples as a stream, read as the hourly tide table.

The stream appends samples to a table of files, which is reduced to hours when
it is read.  A sample that arrives days late still counts for its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tides
from ..session import new_output_dir, prepare_session
from ..sources.tables import read_stream
from .appended import append_available


def tide_samples_stream_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Stream the tide samples; return the hourly tides of all samples.

    Called again with the same ``out_dir``, it takes up only new files.
    """
    prepare_session(spark)
    samples = read_stream(spark, data_dir, "tide_samples", files_per_batch).drop("ingested_at")
    return tides.hourly_tides(append_available(samples, out_dir or new_output_dir(spark, "tide_stream")))
