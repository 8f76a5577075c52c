"""Streams that append decoded rows to a table of files.

Nothing written is ever rewritten.  Whoever reads the table picks the winner of
each key, by the same rule as the batch job, so neither late rows nor the order
of arrival make a difference.  Spark's file sink records each finished
micro-batch, so a restart takes up only new files and repeats no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_available(rows: DataFrame, out: str) -> DataFrame:
    """Append all available rows of a stream to the table below ``out``; return the whole table."""
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{out}/rows")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")
