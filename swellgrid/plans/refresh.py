"""The daily job: load every landed feed, assign stations, rebuild the marts,
run the checks and publish.

Landed feeds are merged into tables stored by date, of which only the
touched dates are rewritten.  Every mart is written below one run folder in
the session's checkpoint root, so a published mart is always a complete
rebuild (the written scored hours cut the lineage before the gate and the
rollups read them).
Whatever a load could not take is written as a table too, and fails the run.
The returned summary lists each written table with its row count, the run
status and the number of failed items and rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir, prepare_session
from ..sources.tables import RawTables
from . import checks, heats, ingest, registry, reviews
from .runs import finish_run
from .surf import DEFAULT_AS_OF, SurfModel, complete_days, daily_mart, hourly_mart


def publish_views(spark: SparkSession, summary: DataFrame, database: str) -> list[str]:
    """Point one view a table at what a complete run wrote, so that readers keep one stable name.

    ``summary`` is that of :func:`daily_refresh`.  Each view is replaced in
    one step; readers of the old one finish on the files they opened.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for row in summary.select("table_name", "path").collect():  # one row a table
        names.append(f"`{database}`.`{row.table_name}`")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS SELECT * FROM parquet.`{row.path}`")
    return names


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def daily_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store: str | None = None, strict: bool = False) -> DataFrame:
    """Run the whole daily job over one data folder; returns the run summary.

    ``store`` keeps the merged feeds from day to day; each run rewrites only
    the dates that its payloads touch.  Without one, the job starts from the
    raw tables of the data folder.
    """
    prepare_session(spark)
    run = new_output_dir(spark, "daily_refresh")
    raw = RawTables(spark, data_dir)
    written: dict[str, str] = {}

    store = store or f"{run}/by_date"
    rejected: dict[str, DataFrame] = {}
    for name, result in ingest.merge_by_date(raw, store).items():
        written[name] = f"{store.rstrip('/')}/{name}"
        written[f"{name}_changes"] = _write(result.table, f"{run}/{name}_changes.parquet")
        rejected[f"{name}_quarantine"] = result.quarantine
    registry_table, rejected["spots_without_station"] = registry.refresh_registry(raw)
    written["tide_stations"] = _write(registry_table, f"{run}/tide_stations.parquet")

    merged = RawTables(spark, data_dir, overrides=dict(written))
    for name in ("weather_archive", "marine_archive"):
        archive = ingest.backfill_by_date(merged, name, store)
        written[name] = f"{store.rstrip('/')}/{name}"
        rejected[f"{name}_quarantine"] = archive.quarantine
    buoy_load, heat_load = registry.load_buoys(merged), heats.load_heats(merged)
    written["buoy_rows"] = _write(buoy_load.rows, f"{run}/buoy_rows.parquet")
    written["heat_results"] = _write(heat_load.results, f"{run}/heat_results.parquet")
    rejected["buoy_rows_quarantine"] = buoy_load.quarantine
    rejected["unknown_platforms"] = buoy_load.unknown_platforms
    rejected["unknown_events"] = heat_load.unknown_events
    rejected["refused_items"] = reviews.refused_items_of(raw)
    for name, df in rejected.items():
        written[name] = _write(df, f"{run}/{name}.parquet")

    model = SurfModel(spark, data_dir, as_of, raw=merged)
    written["scored_hours"] = _write(model.week_scored_hours, f"{run}/scored_hours.parquet")
    scored = spark.read.parquet(written["scored_hours"])
    hourly = hourly_mart(scored, complete_days(model.expected_hours, scored, as_of))
    written["fct_surf_hourly"] = _write(hourly, f"{run}/fct_surf_hourly.parquet")
    written["fct_surf_daily"] = _write(
        daily_mart(spark.read.parquet(written["fct_surf_hourly"])), f"{run}/fct_surf_daily.parquet"
    )

    report = ingest.load_failure_report_of(raw.feed_payloads)
    written["load_report"] = _write(report, f"{run}/load_report.parquet")
    quality = checks.quality_report_of(SurfModel(spark, data_dir, as_of, raw=merged))
    written["quality_report"] = _write(quality, f"{run}/quality_report.parquet")

    counts = [
        (name, path, spark.read.parquet(path).count()) for name, path in written.items()
    ]
    failed_items = spark.read.parquet(written["load_report"]).where("status = 'failed'").count()
    failed_rules = spark.read.parquet(written["quality_report"]).where("NOT passed").count()
    rejects = sum(rows for name, _path, rows in counts if name in rejected)
    status = finish_run(spark, "daily_refresh", failed_items + failed_rules + rejects, strict)
    summary = spark.createDataFrame(counts, "table_name STRING, path STRING, rows BIGINT")
    return summary.withColumns(
        {
            "run_status": F.lit(status),
            "failed_items": F.lit(failed_items).cast("bigint"),
            "failed_rules": F.lit(failed_rules).cast("bigint"),
        }
    )
