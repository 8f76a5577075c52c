"""Weather and marine archives kept in buckets by spot.

Years of hourly history are decoded once, when they land.  Both tables have
the same buckets, so they join hour by hour where they lie, without a shuffle,
and only new payloads need decoding later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merge
from ..session import prepare_session
from ..sources.tables import RawTables
from . import ingest
from .publish import publish
from .runs import finish_run

ARCHIVES = {"weather_archive": ingest.WEATHER_ARCHIVE, "marine_archive": ingest.MARINE_ARCHIVE}
KEYS = ["spot_id", "observation_time"]
#: Buckets of a new archive; a spot's history is bounded by the calendar, so buckets stay even.
BUCKETS = 200


def open_archives(spark: SparkSession, database: str, location: str, buckets: int = BUCKETS) -> None:
    """Name the archives below ``location`` in the catalog; those that don't exist start empty.

    Every session may call it.  All must name the number of buckets that the
    archives were started with.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in ARCHIVES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
                  f"CLUSTERED BY (spot_id) SORTED BY (spot_id, observation_time) INTO {buckets} BUCKETS LOCATION '{location.rstrip('/')}/{name}'")


def extend_archives(spark: SparkSession, data_dir: str, database: str, strict: bool = False) -> dict[str, int]:
    """Append the hours of landed archive payloads that the archives lack; returns their numbers.

    The earliest payload of an hour wins, stored hours stay as they are, and a
    run that brings nothing new writes no file.  Failed items are written as a
    table, and so is the status of the run.
    """
    prepare_session(spark)
    added = {}
    for name in ARCHIVES:
        stored = spark.table(f"`{database}`.`{name}`")
        rows, failed, submitted = ingest._archive_rows(RawTables(spark, data_dir), name)
        first = merge.pick_per_key(rows, KEYS, ingest.latest_first(), latest=False, columns=stored.columns).select(*stored.columns)
        new = publish(spark, first.join(stored.select(*KEYS), KEYS, "left_anti"), f"{name}-new")
        if count := new.count():
            buckets = int(spark.sql(f"DESCRIBE EXTENDED `{database}`.`{name}`").where("col_name = 'Num Buckets'").first().data_type)
            # One task a bucket, so that each load adds one file to it.
            new.repartition(buckets, "spot_id").write.insertInto(f"`{database}`.`{name}`")
        added[name] = count
        finish_run(spark, name, publish(spark, failed, f"{name}-quarantine").count(), strict, rows_submitted=submitted)
    return added


def archive(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One stored archive."""
    return spark.table(f"`{database}`.`{name}`")
