"""Quality checks fire on planted faults and stay quiet on clean rows."""

import datetime as dt
import random

import pytest

from swellgrid.operators import quality as q
from swellgrid.plans import checks
from swellgrid.plans.checks import key_rule_counts

T = dt.datetime(2026, 11, 1)
REG = "spot_id BIGINT, tide_station_id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_active BOOLEAN"


def _at(h):
    return None if h is None else T + dt.timedelta(hours=h)


def _brute_force(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[0] != b[0] or not a[1] < b[1]:
                continue
            af, at, bf, bt = a[2], a[3], b[2], b[3]
            ok1 = af is None or bt is None or af < bt
            ok2 = bf is None or at is None or bf < at
            if ok1 and ok2:
                out.add((a[0], a[1], b[1]))
    return out


def test_overlap_sweep_matches_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for spot in range(6):
        for k in range(rng.randint(1, 7)):
            f = rng.choice([None, rng.randint(0, 40)])
            t = rng.choice([None, rng.randint(0, 60)])
            rows.append((spot, f"s{spot}/{k}", _at(f), _at(t), rng.random() < 0.5))
    # Touching windows pass; a handover at the same instant is not an overlap.
    rows += [(9, "h/a", None, _at(10), False), (9, "h/b", _at(10), None, True)]
    df = spark.createDataFrame(rows, REG)
    got = {(r["spot_id"], r["station_a"], r["station_b"]) for r in q.overlapping_windows(df).collect()}
    assert got == _brute_force(rows)


def test_station_rules(spark):
    df = spark.createDataFrame(
        [
            (1, "a/1", None, _at(5), False),
            (1, "a/2", _at(5), None, True),
            (2, "b/1", _at(9), _at(3), True),  # start after end
            (2, "b/2", None, None, True),  # second active station
            (3, "c/1", None, None, False),  # no active station
        ],
        REG,
    )
    assert {(r["spot_id"], r["active_count"]) for r in q.one_active_violations(df).collect()} == {(2, 2), (3, 0)}
    assert [r["tide_station_id"] for r in q.invalid_periods(df).collect()] == ["b/1"]


def test_key_checks(spark):
    df = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (2, None, "y"), (3, None, "z")], "id BIGINT, k BIGINT, s STRING")
    assert [(r["value"], r["n_rows"]) for r in q.unique_violations(df, "t", "id").collect()] == [("1", 2)]
    grain = {(r["key_text"], r["row_count"]) for r in q.grain_violations(df, "t", ["k"]).collect()}
    assert grain == {("1", 2), ("", 2)}  # NULLs group together
    parent = spark.createDataFrame([(1,)], "k BIGINT")
    rel = [(r["value"], r["n_rows"]) for r in q.relationship_violations(df, "t", "id", parent, "k").collect()]
    assert sorted(rel) == [("2", 1), ("3", 1)]
    nn = q.not_null_violations(df, "t", ["k"], df["id"]).collect()
    assert sorted(r["row_key"] for r in nn) == ["2", "3"]


def test_report_counts_equal_listed_violations(spark, sf001):
    from pyspark.sql import functions as F

    from swellgrid.plans import checks

    report = {r["rule"]: r["violations"] for r in checks.quality_report(spark, sf001).collect()}
    raw = checks._raw(spark, sf001)
    listed = {}
    nn = checks.not_null_checks(raw)
    rule = F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name")
    listed.update({r[0]: r[1] for r in nn.groupBy(rule).count().collect()})
    rng = checks.range_checks(raw, checks.buoys.buoy_pivot(checks.load_buoys(raw).rows))
    listed.update({r[0]: r[1] for r in rng.groupBy(F.concat(F.lit("range:"), "rule")).count().collect()})
    assert all(report[k] == v for k, v in listed.items())
    assert all(v == 0 for k, v in report.items() if k.startswith(("not_null:", "range:")) and k not in listed)
    assert len(report) == 57 and all(r is not None for r in report.values())


def test_key_rules_share_one_grouping(spark):
    rows = [(1, 1, "a"), (1, 1, "b"), (2, 1, "b"), (None, 9, "c"), (None, 9, "c"), (3, 9, None), (4, None, None)]
    df = spark.createDataFrame(rows, "id LONG, spot_id LONG, hour STRING")
    spots = spark.createDataFrame([(1,), (2,), (None,)], "spot_id LONG")
    counts = key_rule_counts(df, "t", ["id"], [["spot_id", "hour"]], {"spot_id": spots})
    assert dict(map(tuple, counts.collect())) == {"unique:t.id": 1, "grain:t": 2, "relationships:t.spot_id": 1}
