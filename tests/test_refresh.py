"""The daily job over a whole data folder."""

from swellgrid.plans import refresh, reviews


def test_daily_refresh_writes_what_the_loads_refused(spark, sf0001):
    summary = {r["table_name"]: r for r in refresh.daily_refresh(spark, sf0001).collect()}
    refused = spark.read.parquet(summary["refused_items"]["path"])
    assert sorted(map(tuple, refused.collect())) == sorted(map(tuple, reviews.refused_items(spark, sf0001).collect()))
    assert {r["run_status"] for r in summary.values()} == {"failed"} or refused.count() == 0
    assert summary["fct_surf_daily"]["rows"] > 0
    store = summary["weather_hourly"]["path"].removesuffix("/weather_hourly")
    views = refresh.publish_views(spark, spark.createDataFrame(list(summary.values())), "surf_test")
    assert spark.table("surf_test.fct_surf_daily").count() == summary["fct_surf_daily"]["rows"] and len(views) == len(summary)

    again = {r["table_name"]: r for r in refresh.daily_refresh(spark, sf0001, store=store).collect()}
    for name in ("weather_hourly", "tide_samples", "marine_archive", "fct_surf_daily"):
        assert again[name]["rows"] == summary[name]["rows"]
    changes = spark.read.parquet(again["weather_hourly_changes"]["path"])
    assert changes.where("inserted + changed > 0").count() == 0 and changes.count() > 0
    refresh.publish_views(spark, spark.createDataFrame(list(again.values())), "surf_test")
    assert spark.table("surf_test.fct_surf_daily").inputFiles() == spark.read.parquet(again["fct_surf_daily"]["path"]).inputFiles()
