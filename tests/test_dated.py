"""Tables stored by date: only touched dates change, and ids stay unique."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from swellgrid.operators.dated import DatedTable, with_next_ids
from swellgrid.session import new_output_dir

SCHEMA = "id LONG, spot_id LONG, observation_time TIMESTAMP, height DOUBLE, ingested_at TIMESTAMP"
KEYS = ["spot_id", "observation_time"]


def _t(day, hour=0):
    return dt.datetime(2026, 11, day, hour)


def _files(table):
    return {str(p): p.stat().st_mtime_ns for p in Path(table.path.removeprefix("file:")).rglob("*.parquet")}


def _table(spark, rows):
    return DatedTable.create(spark.createDataFrame(rows, SCHEMA), new_output_dir(spark, "test-dated"), KEYS, "observation_time")


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA.removeprefix("id LONG, "))


def test_a_merge_rewrites_only_touched_dates(spark):
    table = _table(spark, [
        (5, 1, _t(1), 1.0, _t(9)), (7, 1, _t(2), None, _t(9)), (9, 1, _t(2, 5), 2.0, _t(9)), (11, 2, _t(2), 3.0, _t(9)),
        (12, 2, _t(2), 3.5, _t(9)), (20, 1, _t(3), 4.0, _t(9)),
    ])
    before = _files(table)
    batch = _batch(spark, [(1, _t(2), None, _t(10)), (1, _t(2, 5), 2.5, _t(10)), (2, _t(2), None, _t(10)), (3, _t(2), 6.0, _t(10)), (3, _t(4), 7.0, _t(10))])
    report = sorted(map(tuple, table.merge(batch).collect()))
    assert report == [(dt.date(2026, 11, 2), 4, 1, 2, 1), (dt.date(2026, 11, 4), 0, 1, 0, 0)]
    got = {(r.spot_id, r.observation_time): (r.id, r.height, r.ingested_at) for r in table.read().collect()}
    new = {got.pop((3, _t(2)))[0], got.pop((3, _t(4)))[0]}
    assert new == {21, 22} and table.read().count() == 7
    assert got == {(1, _t(1)): (5, 1.0, _t(9)), (1, _t(2)): (7, None, _t(10)), (1, _t(2, 5)): (9, 2.5, _t(10)), (2, _t(2)): (11, None, _t(10)), (1, _t(3)): (20, 4.0, _t(9))}
    after = _files(table)
    assert {p for p in before if "2026-11-02" not in p} == {p for p in before if after.get(p) == before[p]}

    rows = sorted(map(tuple, table.read().collect()))
    again = sorted(map(tuple, table.merge(batch).collect()))
    assert again == [(dt.date(2026, 11, 2), 4, 0, 0, 4), (dt.date(2026, 11, 4), 1, 0, 0, 1)]
    assert _files(table) == after and sorted(map(tuple, table.read().collect())) == rows


def test_absent_rows_are_appended_once(spark):
    table = _table(spark, [(1, 1, _t(1), 1.0, _t(9))])
    before = _files(table)
    batch = _batch(spark, [(1, _t(1), 9.0, _t(10)), (2, _t(1), 2.0, _t(10)), (2, _t(5), 3.0, _t(10))])
    assert table.insert_absent(batch) == 2
    after = _files(table)
    assert before.items() <= after.items() and {(r.id, r.height) for r in table.read().collect()} in ({(1, 1.0), (2, 2.0), (3, 3.0)}, {(1, 1.0), (3, 2.0), (2, 3.0)})
    assert table.insert_absent(batch) == 0 and _files(table) == after


def test_only_the_wanted_dates_are_read(spark):
    table = _table(spark, [(i, 1, _t(1 + i), 1.0, _t(9)) for i in range(9)])
    assert len(table.read([dt.date(2026, 11, 3)]).inputFiles()) == 9  # all that the table has
    plan = table.read([dt.date(2026, 11, 3)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stored_date" in plan or "PartitionFilters: [(stored_date" in plan
    assert table.read([dt.date(2026, 11, 3)]).count() == 1


def test_an_empty_table_and_an_empty_batch(spark):
    table = _table(spark, [])
    assert table.read().count() == 0 and table.merge(_batch(spark, [])).count() == 0
    assert table.merge(_batch(spark, [(1, _t(1), 1.0, _t(9))])).count() == 1
    assert [r.id for r in table.read().collect()] == [1]


def test_next_ids_have_no_gaps_over_many_buckets(spark):
    rows = spark.range(1000).select(F.lit(None).cast("long").alias("id"), F.col("id").alias("spot_id"))
    assert sorted(r.id for r in with_next_ids(rows, ["spot_id"], 40, rows_a_bucket=90).collect()) == list(range(41, 1041))
