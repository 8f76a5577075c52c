"""Writing results as tables in the shared checkpoint folder.

A job that must write its table writes it to a fresh folder below the
session's checkpoint root and returns a DataFrame read back from there.
The read-back cuts the lineage, so a lost executor later recomputes from
the written files rather than from the raw landed payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir


def publish(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder and return the written table."""
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
