"""Pools, squads, requests and history against plain-Python computations."""
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gaffer.operators import history as H
from gaffer.operators import pool as PL

from tests import plain

SEASON = "2031/32"


def test_candidate_pool_matches_plain(spark, odd):
    got = {r["element"]: r for r in PL.candidate_pool(spark, odd, SEASON, 5, 8).collect()}
    exp = plain.candidate_pool(odd, SEASON, 5, 8)
    assert set(got) == set(exp)
    for el, e in exp.items():
        assert plain.close(got[el]["average_points"], e["average_points"])
        assert got[el]["value"] == e["value"] and got[el]["team"] == e["team"]


def test_reversed_horizon_scores_zero(spark, odd):
    pool = PL.candidate_pool(spark, odd, SEASON, 8, 5)
    assert pool.where(F.col("average_points") != 0).count() == 0
    assert PL.horizon_average(PL.stand_in_predictions(spark, odd, SEASON), 8, 5).count() == 0


def test_horizon_counts_blank_and_double_weeks(spark, odd):
    preds = plain.stand_in(odd, SEASON)
    got = {r["element"]: r["average_points"] for r in PL.horizon_average_job(spark, odd, SEASON, 3, 6).collect()}
    exp = {}
    for (el, ev), scores in preds.items():
        if 3 <= ev <= 6:
            exp[el] = exp.get(el, 0.0) + sum(scores)
    assert set(got) == set(exp)
    for el in exp:
        assert plain.close(got[el], exp[el] / 4)


def test_pools_for_horizons_equal_single_pools(spark, odd):
    hz = spark.createDataFrame([(5, 8), (1, 1), (9, 3)], "start_event bigint, end_event bigint")
    snap = PL.P.latest_snapshots(spark, odd, season=SEASON, strict=True, columns=PL.POOL_SNAPSHOT_COLUMNS)
    preds = PL.stand_in_predictions(spark, odd, SEASON)
    many = PL.pools_for_horizons(snap, preds, hz).collect()
    assert {(r["start_event"], r["end_event"]) for r in many} == {(5, 8), (1, 1)}
    single = {r["element"]: r["average_points"] for r in PL.candidate_pool(spark, odd, SEASON, 1, 1).collect()}
    for r in many:
        if (r["start_event"], r["end_event"]) == (1, 1):
            assert plain.close(r["average_points"], single[r["element"]])


def test_rank_is_consecutive(spark, odd):
    ranks = [r["rank"] for r in PL.rank_candidates(spark, odd).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_refresh_tables_use_only_newest_payload(spark, odd):
    hist, fix, rejects = H.refresh_tables(spark, odd, SEASON)
    newest = {}
    for r in plain.rows(odd, "summary_payloads"):
        if r["season"] != SEASON:
            continue
        t = plain.naive(r["fetched_at"])
        if r["element"] not in newest or t > newest[r["element"]][0]:
            newest[r["element"]] = (t, plain.parse(r["body"]))
    good = {e: d for e, (t, d) in newest.items()
            if d is not None and isinstance(d.get("history"), list) and isinstance(d.get("fixtures"), list)}
    assert hist.count() == sum(len(d["history"]) for d in good.values())
    assert fix.count() == sum(len(d["fixtures"]) for d in good.values())
    assert {r["element"] for r in rejects.collect()} == set(newest) - set(good)


def test_rolling_form_excludes_current_match(spark, odd):
    rows = H.rolling_form(spark, odd).where(F.col("season") == SEASON).collect()
    hist = plain.newest_valid_summaries(odd, SEASON)
    for r in rows[:200]:
        items = sorted(hist[(SEASON, r["element"])]["history"], key=lambda h: (h["kickoff_time"], h["fixture"]))
        i = [h["fixture"] for h in items].index(r["fixture"])
        prev = [plain.to_num(h["minutes"]) for h in items[max(0, i - 10):i]]
        prev = [x for x in prev if x is not None]
        exp = sum(prev) / len(prev) if prev else None
        assert plain.close(r["rolling_avg_minutes_element_p10"], exp)
