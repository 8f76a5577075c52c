"""Readers for the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each read uses the declared schema, so column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS

#: Folder column of tables that are stored by date.
STORED_DATE = "stored_date"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessors for the raw tables of one data folder.

    ``RawTables(spark, path).weather_hourly`` is a DataFrame over that table;
    nothing is read until an action runs.

    ``overrides`` maps a table name to another dataset path, for instance a
    freshly merged copy of that table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "data_dir", "overrides"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.overrides[name]).drop(STORED_DATE)
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read one raw table as a stream of its files, oldest first.

    A table stored as a folder of files streams that folder; a table stored
    as a single file streams its folder filtered to that file name.
    """
    path = table_path(data_dir, name)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
    )
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
