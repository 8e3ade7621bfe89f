"""Validity periods, sittings and club strengths."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from gaffer.operators import periods, strengths
from gaffer.sources import storage as ST
from gaffer.streaming import sittings

from tests import plain

T = datetime(2031, 9, 1)


def test_periods_end_only_where_something_changes(spark):
    day = lambda n: T + timedelta(days=n)
    rows = [(1, day(0), 50, 3, "a"), (1, day(1), 50, 3, "a"), (1, day(5), 51, 3, "a"), (1, day(6), 50, 3, "a"),
            (2, day(2), None, 3, None), (2, day(3), None, 3, None), (2, day(4), None, 3, "i")]
    found = periods.validity_periods(spark.createDataFrame(rows, "element long, fetched_at timestamp, now_cost long, team long, status string"))
    assert {(r.element, r.valid_from, r.valid_to) for r in found.collect()} == {
        (1, day(0), day(5)), (1, day(5), day(6)), (1, day(6), None), (2, day(2), day(4)), (2, day(4), None)}
    asked = spark.createDataFrame([(1, T - timedelta(1)), (1, day(5)), (1, day(5) - timedelta(microseconds=1)), (2, day(9)), (3, day(9))],
                                  "element long, fetched_at timestamp")
    got = {(r.element, r.fetched_at): r.valid_from for r in periods.as_of(asked, found).collect()}
    assert list(got.values()).count(None) == 2 and got[(1, day(5))] == day(5) and got[(2, day(9))] == day(4)
    assert got[(1, day(5) - timedelta(microseconds=1))] == day(0)


def test_every_pick_gets_the_newest_state_before_it(spark, odd):
    season = max(s for s, _ in plain.bootstrap_payloads(odd).values())
    seen = {}
    for t, (s, body) in sorted(plain.bootstrap_payloads(odd, strict=True).items()):
        if s == season:
            for e in body["elements"]:
                seen.setdefault(e["id"], []).append((t, (e["now_cost"], e["team"], e["status"])))
    expected = {}
    for r in plain.rows(odd, "public_picks"):
        body = plain.parse(r["body"])
        if body and isinstance(body.get("picks"), list):
            t = plain.naive(r["fetched_at"])
            for p in body["picks"]:
                if p.get("element") is not None:
                    before = [state for at, state in seen.get(p["element"], []) if at <= t]
                    expected[(r["entry"], r["event"], t, p["element"])] = before[-1] if before else (None, None, None)
    rows = periods.player_validity_periods(spark, odd).collect()
    assert len(rows) == len(expected)
    assert {(r.entry, r.event, plain.naive(r.fetched_at), r.element): (r.now_cost, r.team, r.status) for r in rows} == expected


def plain_sessions(rows, pause):
    out, by = set(), {}
    for i, entry, t in rows:
        by.setdefault(entry, []).append((t, i))
    for entry, times in by.items():
        times.sort()
        start = 0
        for at in range(1, len(times) + 1):
            if at == len(times) or times[at][0] - times[at - 1][0] > pause:
                out.add((entry, times[start][0], times[at - 1][0], at - start, times[at - 1][1]))
                start = at
    return out


@pytest.fixture
def requests(spark, tmp_path):
    """Made-up requests in four files that arrive out of order."""
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 6)), T + timedelta(minutes=int(rng.integers(0, 4000)))) for i in range(600)]
    rows += [(1000, 9, T), (1001, 9, T + timedelta(minutes=30)), (1002, 9, T + timedelta(minutes=60, microseconds=1)), (1003, 9, T)]

    def arrive(part):
        spark.createDataFrame(rows[part::4], "request_id long, entry long, submitted_at timestamp").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/optimise_requests.parquet")

    return rows, arrive, str(tmp_path)


def test_sittings_do_not_depend_on_arrival_or_stops(spark, requests, monkeypatch):
    rows, arrive, root = requests
    half, out = timedelta(minutes=30), f"{root}/out"
    arrive(2)
    arrive(0)
    sittings.request_sessions(spark, root, out, max_files=1)
    arrive(3)
    write = ST.write_buckets

    def stop(*args):
        write(*args)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(ST, "write_buckets", stop)
    with pytest.raises(Exception, match="stopped after the write"):
        sittings.request_sessions(spark, root, out, max_files=1)
    monkeypatch.setattr(ST, "write_buckets", write)
    arrive(1)
    got = {tuple(r) for r in sittings.request_sessions(spark, root, out, max_files=1).collect()}
    assert got == plain_sessions(rows, half) and sum(r[3] for r in got) == len(rows)


def test_strengths_maximise_the_likelihood():
    rng = np.random.default_rng(1)
    games = [(a, b, home, 1, int(rng.poisson(1.3 * (1.4 if a == 0 else 1) * (1.2 if home else 1)))) for a in range(6) for b in range(6)
             if a != b for home in (True, False)]
    base, home, attack, defence = strengths.fit(games)

    def value(base, home, attack, defence):
        x = [base * attack[g[0]] * defence[g[1]] * (home if g[2] else 1) for g in games]
        return sum(g[4] * np.log(v) - v for g, v in zip(games, x)) - sum(np.log(f) ** 2 for d in (attack, defence) for f in d.values()) / 2

    best = value(base, home, attack, defence)
    for club in attack:
        for change in (0.999, 1.001):
            assert value(base, home, attack | {club: attack[club] * change}, defence) < best
            assert value(base, home, attack, defence | {club: defence[club] * change}) < best
    assert value(base * 1.001, home, attack, defence) < best and value(base, home * 0.999, attack, defence) < best
    assert np.prod(list(attack.values())) == pytest.approx(1) and np.prod(list(defence.values())) == pytest.approx(1)
    assert strengths.fit([g for g in games if g[2]]) is None


def test_strengths_cover_every_known_match(spark, sf01, tmp_path):
    season = "2031/32"
    home, away, coming, scores = {}, {}, {}, set()
    for r in plain.rows(sf01, "summary_payloads"):
        body = plain.parse(r["body"])
        if r["season"] == season and body and isinstance(body.get("history"), list) and isinstance(body.get("fixtures"), list):
            for h in body["history"]:
                (away if h["was_home"] else home)[h["fixture"]] = h["opponent_team"]
                scores.add(h["fixture"])
            for x in body["fixtures"]:
                coming[x["id"]] = (x["team_h"], x["team_a"])
    for i, (h, a) in coming.items():
        home.setdefault(i, h)
        away.setdefault(i, a)
    known = [i for i in scores if i in home and i in away]
    got = {r.team: r.matches for r in strengths.club_strengths(spark, sf01, str(tmp_path)).collect()}
    assert got == {club: sum(club in (home[i], away[i]) for i in known) for club in {c for i in known for c in (home[i], away[i])}}
    expected = ST.read_version(spark, f"{tmp_path}/expected_goals").collect()
    assert {r.fixture for r in expected} <= set(coming) - scores and all(r.expected_h > 0 and r.expected_a > 0 for r in expected)
