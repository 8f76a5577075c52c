"""Keyed merges: latest-wins upsert, first-write-wins backfill, registry changes."""

import datetime as dt

from pyspark.sql import functions as F

from swellgrid.operators import merge

T = dt.datetime(2026, 11, 8)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_latest_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, 10.0, "a"), (2, 20.0, "b")], "k INT, v DOUBLE, s STRING")
    batch = spark.createDataFrame(
        [
            (1, None, "new", T, "f1"),  # a NULL overwrites
            (1, 99.0, "old", T - dt.timedelta(days=1), "f0"),  # older fetch loses
            (3, 30.0, "c", T, "f1"),
            (3, 31.0, "c2", T, "f2"),  # same fetch time: greater landing file wins
        ],
        "k INT, v DOUBLE, s STRING, fetched_at TIMESTAMP, landing_file STRING",
    )
    order = F.struct("fetched_at", "landing_file")
    once = merge.upsert_latest(target, batch, ["k"], order)
    assert _rows(once, ["k", "v", "s"]) == [(1, None, "new"), (2, 20.0, "b"), (3, 31.0, "c2")]
    twice = merge.upsert_latest(once, batch, ["k"], order)
    assert _rows(twice, ["k", "v", "s"]) == _rows(once, ["k", "v", "s"])


def test_insert_if_absent_first_write_wins(spark):
    target = spark.createDataFrame([(1, 1.0)], "k INT, v DOUBLE")
    batch = spark.createDataFrame(
        [(1, 9.0, T, "a"), (2, 2.0, T, "b"), (2, 3.0, T, "a")],
        "k INT, v DOUBLE, fetched_at TIMESTAMP, landing_file STRING",
    )
    order = F.struct("fetched_at", "landing_file")
    once = merge.insert_if_absent(target, batch, ["k"], order)
    assert _rows(once, ["k", "v"]) == [(1, 1.0), (2, 3.0)]
    assert _rows(merge.insert_if_absent(once, batch, ["k"], order), ["k", "v"]) == [(1, 1.0), (2, 3.0)]


REGISTRY = (
    "tide_station_id STRING, spot_id BIGINT, station_name STRING, is_active BOOLEAN, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP"
)


def test_replace_station_closes_and_opens_at_the_same_instant(spark):
    registry = spark.createDataFrame(
        [
            ("a/1", 1, "old", True, None, None),
            ("a/0", 1, "retired", False, None, T - dt.timedelta(days=30)),
            ("b/1", 2, "other", True, None, None),
        ],
        REGISTRY,
    )
    changes = spark.createDataFrame(
        [(1, "a/2", T, "new"), (7, "z/9", T, "nowhere")],
        "spot_id BIGINT, tide_station_id STRING, change_time TIMESTAMP, station_name STRING",
    )
    out, rejected = merge.replace_station(registry, changes)
    got = {r["tide_station_id"]: r for r in out.collect()}
    assert got["a/1"]["is_active"] is False and got["a/1"]["valid_to"] == T
    assert got["a/2"]["is_active"] is True and got["a/2"]["valid_from"] == T and got["a/2"]["valid_to"] is None
    assert got["a/0"]["valid_to"] == T - dt.timedelta(days=30) and got["a/0"]["is_active"] is False
    assert got["b/1"]["is_active"] is True and got["b/1"]["valid_to"] is None
    assert [r["spot_id"] for r in rejected.collect()] == [7]


def test_add_validity_columns_is_rerunnable(spark):
    legacy = spark.createDataFrame([("a/1", 1)], "tide_station_id STRING, spot_id BIGINT")
    once = merge.add_validity_columns(legacy)
    assert once.first()["is_active"] is True and once.first()["valid_from"] is None
    twice = merge.add_validity_columns(once)
    assert twice.columns == once.columns and twice.collect() == once.collect()


def test_a_spot_with_two_active_stations_gets_one_new_one(spark):
    registry = spark.createDataFrame([("a", 1, True, None, None), ("b", 1, True, None, None)],
                                     "tide_station_id STRING, spot_id LONG, is_active BOOLEAN, valid_from TIMESTAMP, valid_to TIMESTAMP")
    changes = spark.createDataFrame([(1, "c")], "spot_id LONG, tide_station_id STRING").selectExpr("*", "TIMESTAMP '2026-11-10 12:00:00' AS change_time")
    updated, rejected = merge.replace_station(registry, changes)
    assert sorted((r.tide_station_id, r.is_active) for r in updated.collect()) == [("a", False), ("b", False), ("c", True)]
    assert rejected.count() == 0
