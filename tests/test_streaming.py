"""Streams reach the batch result and resume without duplicates."""

import tempfile

from pyspark.sql import functions as F

from swellgrid.operators import tides
from swellgrid.plans import heats, registry
from swellgrid.sources.tables import RawTables, read_raw, table_path
from swellgrid.streaming.buoy_stream import buoy_stream_pivot
from swellgrid.streaming.heat_stream import stream_heats
from swellgrid.streaming.tide_stream import tide_samples_stream_hourly


def test_tide_stream_equals_batch_and_restarts(spark, sf0001):
    samples = read_raw(spark, sf0001, "tide_samples")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Land the samples as several files in arrival order (late samples last).
    samples.orderBy("ingested_at", "id").repartitionByRange(4, "ingested_at", "id").write.parquet(
        f"{landing}/tide_samples.parquet"
    )
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = tide_samples_stream_hourly(spark, landing, out_dir=out)
    want = tides.hourly_tides(samples)
    cols = want.columns
    assert sorted(first.select(cols).collect()) == sorted(want.collect())
    again = tide_samples_stream_hourly(spark, landing, out_dir=out)
    assert sorted(again.select(cols).collect()) == sorted(want.collect())


def test_buoy_stream_equals_batch_with_moved_and_missing_positions(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("buoy_platforms", "surf_spots"):
        read_raw(spark, odd_dir, name).write.parquet(table_path(landing, name))
    readings = read_raw(spark, odd_dir, "buoy_readings")
    path = table_path(landing, "buoy_readings")
    readings.repartition(3, "time").write.parquet(path)
    out = f"{landing}/out"
    first = buoy_stream_pivot(spark, landing, out)
    assert sorted(map(str, first.collect())) == sorted(map(str, registry.buoy_pivot(spark, landing).collect()))
    # A later export moves some readings.
    readings.where("latitude IS NOT NULL").limit(50).withColumn("latitude", F.col("latitude") + 1).coalesce(1).write.mode("append").parquet(path)
    again = buoy_stream_pivot(spark, landing, out)
    assert sorted(map(str, again.collect())) == sorted(map(str, registry.buoy_pivot(spark, landing).collect()))
    assert again.where("latitude IS NULL").count() > 0


def _land(spark, source, name, landing, files):
    """A table as several files, its rows in mixed order."""
    read_raw(spark, source, name).repartition(files).write.parquet(table_path(landing, name))


def test_heat_stream_equals_batch_and_restarts(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, odd_dir, "surf_spots", landing, 1)
    _land(spark, odd_dir, "heat_pages", landing, 3)
    want = heats.load_heats(RawTables(spark, landing))
    for _ in range(2):
        got = stream_heats(spark, landing, f"{landing}/out")
        assert sorted(map(str, got.results.collect())) == sorted(map(str, want.results.collect()))
        assert sorted(map(str, got.unknown_events.collect())) == sorted(map(str, want.unknown_events.collect()))
