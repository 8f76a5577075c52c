import uuid
from pathlib import Path

from swellgrid.plans import archives, history
from swellgrid.session import new_output_dir


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder.removeprefix("file:")).rglob("*.parquet")}


def test_stored_archives_join_in_place_and_grow_by_new_hours(spark, sf0001):
    database, folder = f"archives_{uuid.uuid4().hex}", new_output_dir(spark, "archives")
    archives.open_archives(spark, database, folder, buckets=4)
    added = archives.extend_archives(spark, sf0001, database)
    assert all(added.values())
    stored, decoded = history.historical_conditions(spark, sf0001, database), history.historical_conditions(spark, sf0001)
    assert stored.count() == decoded.count() > 0
    assert stored.exceptAll(decoded).isEmpty()
    assert history.archive_period_percentiles(spark, sf0001, database).exceptAll(history.archive_period_percentiles(spark, sf0001)).isEmpty()

    both = archives.archive(spark, database, "weather_archive").join(archives.archive(spark, database, "marine_archive").hint("merge"), archives.KEYS)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    files = _files(folder)
    assert len(files) <= 8
    assert archives.extend_archives(spark, sf0001, database) == dict.fromkeys(added, 0)
    assert _files(folder) == files

    # Another session finds the stored files by their folder alone.
    again = f"{database}_again"
    archives.open_archives(spark, again, folder, buckets=4)
    assert archives.archive(spark, again, "weather_archive").count() == added["weather_archive"]
