"""Results-page extraction and score parsing.

The page below is made up for the tests: two rounds, the same athlete with
the same heat number in both, a DNS score, one counted wave and a block
without a name.
"""

import datetime as dt

from pyspark.sql import functions as F

from swellgrid.plans.heats import extract_heat_results, round_lookup_of
from swellgrid.sources import heat_pages as hp

GTM = "{&quot;round_ids&quot;:&quot;r1,r2&quot;,&quot;round_names&quot;:&quot;Round 1,Final&quot;,&quot;round_numbers&quot;:&quot;1,2&quot;}"


def athlete(aid, name, score, waves, counted, country="France"):
    return (
        f'<div class="hot-heat-athlete" data-athlete-id="{aid}">'
        f'<span class="hot-heat-athlete__name hot-heat-athlete__name--full">{name}</span>'
        f'<span class="athlete-country-flag" title="{country}"></span>'
        f'<div class="hot-heat-athlete__score">{score}</div>'
        f'<div class="hot-heat-athlete__num-waves">{waves}</div>'
        f'<div class="hot-heat-athlete__counted-waves">{counted}</div></div>'
    )


PAGE = (
    f'<html><body><nav><a href="/x" data-gtm-event="{GTM}">Results</a></nav><main>'
    '<section class="post-event-watch-heat-grid__round" data-round-id="r1">'
    '<div class="post-event-watch-heat-grid__heat" data-heat-number="1">'
    + athlete("7", " Ana Sol ", "13.60", "5 waves", "7.50 + 6.10")
    + athlete("8", "Bo Mar", "DNS", "no waves", "")
    + athlete("9", "   ", "1.0", "1 wave", "1.0")
    + "</div></section>"
    '<section class="post-event-watch-heat-grid__round" data-round-id="r2">'
    '<div class="post-event-watch-heat-grid__heat" data-heat-number="1">'
    + athlete("7", "Ana Sol", "15.00", "3 waves", "8.00")
    + "</div></section></main></body></html>"
)


def _pages(spark, spot_name="Test Point"):
    t = dt.datetime(2026, 11, 11)
    return spark.createDataFrame(
        [("e1", "Test Open", 2026, spot_name, "CT", "u", t, PAGE), ("e1", "Test Open", 2026, spot_name, "CT", "u", t, PAGE)],
        "event_id STRING, event_name STRING, event_year INT, spot_name STRING, tour STRING, url STRING, fetched_at TIMESTAMP, html STRING",
    )


def _parsed(spark, spot_name="Test Point"):
    return hp.parsed_pages(_pages(spark, spot_name))


def _spots(spark):
    return spark.createDataFrame([(3, "Test Point")], "spot_id BIGINT, spot_name STRING")


def test_blocks_and_scores(spark):
    blocks = hp.parse_scores(hp.athlete_blocks(hp.distinct_pages(_parsed(spark)))).orderBy("position").collect()
    assert [b["_name"] for b in blocks] == ["Ana Sol", "Bo Mar", "Ana Sol"]
    a, b, c = blocks
    assert (a["heat_score"], a["waves_count"], a["best_wave_1"], a["best_wave_2"]) == (13.6, 5, 7.5, 6.1)
    assert (b["heat_score"], b["waves_count"], b["best_wave_1"], b["best_wave_2"]) == (None, None, None, None)
    assert (c["best_wave_1"], c["best_wave_2"]) == (None, None)


def test_round_lookup(spark):
    rounds = sorted((r["round_id"], r["round_name"], r["round_number"]) for r in round_lookup_of(_parsed(spark)).collect())
    assert rounds == [("r1", "Round 1", 1), ("r2", "Final", 2)]


def test_same_heat_number_in_two_rounds_keeps_later_row(spark):
    results = extract_heat_results(_parsed(spark), _spots(spark)).results.collect()
    ana = [r for r in results if r["surfer_id"] == "7"]
    assert len(ana) == 1 and ana[0]["round"] == "Final" and ana[0]["heat_score"] == 15.0
    assert ana[0]["spot_id"] == 3 and ana[0]["event_date"] is None


def test_unknown_spot_fails_the_event(spark):
    load = extract_heat_results(_parsed(spark, "Nowhere"), _spots(spark))
    assert load.results.count() == 0
    assert [r["event_id"] for r in load.unknown_events.collect()] == ["e1"]


def test_names_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("\n  Ana Made-Up\u00a0\n",), ("\n\t",)], "x STRING")
    assert [r[0] for r in df.select(hp.stripped(F.col("x"))).collect()] == ["Ana Made-Up", ""]
