"""Warnings, gameweek reviews and weekly advice against plain Python."""

import itertools
from collections import Counter, defaultdict

import pytest

from gaffer.operators import history, reviews
from gaffer.plans import weekly
from gaffer.sources import storage
from tests import plain

SEASON = "2031/32"


@pytest.fixture(scope="module")
def players(odd):
    """Newest facts of each player of the season."""
    return plain.latest_snapshots(odd, SEASON)


def newest_squads(odd, key):
    best = {}
    for r in plain.rows(odd, "public_picks"):
        body = plain.parse(r["body"])
        if body and isinstance(body.get("picks"), list):
            k = tuple(r[c] for c in key)
            if k not in best or r["fetched_at"] > best[k][0]:
                best[k] = r["fetched_at"], body["picks"]
    return {k: picks for k, (_, picks) in best.items()}


def best_eleven(squad):
    """The most that any legal eleven of (position, score) rows earns, by trying them all."""
    most = None
    for eleven in itertools.combinations(squad, 11):
        n = Counter(t for t, _ in eleven)
        if n[1] == 1 and 3 <= n[2] <= 5 and 3 <= n[3] <= 5 and 1 <= n[4] <= 3:
            total = sum(s for _, s in eleven) + max(s for _, s in eleven)
            most = total if most is None else max(most, total)
    return most


def test_gameweek_reviews_try_every_eleven(spark, odd, players):
    points = defaultdict(int)
    for (season, element), body in plain.newest_valid_summaries(odd).items():
        for h in body["history"] if season == SEASON else []:
            points[element, plain.to_num(h["round"], int)] += plain.to_num(h["total_points"], int) or 0
    got = {(r.entry, r.event): tuple(r)[2:] for r in reviews.gameweek_review(spark, odd).collect()}
    squads = newest_squads(odd, ("entry", "event"))
    assert got.keys() == squads.keys()
    for i, ((entry, event), picks) in enumerate(sorted(squads.items())):
        scores = [(p["multiplier"] or 0, points[p["element"], event]) for p in picks]
        earned, bench = sum(m * s for m, s in scores), sum(s for m, s in scores if m == 0)
        assert got[entry, event][:2] == (earned, bench)
        members = [(players.get(p["element"], {}).get("element_type"), points[p["element"], event]) for p in picks]
        whole = len({p["element"] for p in picks}) == 15 == len(picks) and Counter(t for t, _ in members) == {1: 2, 2: 5, 3: 5, 4: 3}
        if not whole:
            assert got[entry, event][2:] == (None, None)
        elif i % 10 == 0:
            best = best_eleven(members)
            assert got[entry, event][2:] == (best, best - earned)


def test_alerts_name_doubtful_players_and_blank_clubs(spark, odd, players):
    states = plain.bootstrap_payloads(odd, strict=True)
    newest = states[max(t for t, (season, _) in states.items() if season == SEASON)][1]
    event = next((e["id"] for e in newest["events"] if e["is_next"]), None)
    matches = {(r.team, r.event): r.n_fixtures for r in history.blank_double_gameweeks(spark, odd, SEASON).collect()}
    expected = set()
    for (entry,), picks in newest_squads(odd, ("entry",)).items():
        for p in picks if event else []:
            facts = players.get(p["element"])
            if facts:
                chance, n = facts["chance_of_playing_next_round"], matches.get((facts["team"], event))
                if n == 0 or chance is not None and chance < 100:
                    expected.add((entry, p["position"], p["element"], event, p["is_captain"], chance, n, facts["news"]))
    got = reviews.squad_alerts(spark, odd).drop("safe_web_name").collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_weekly_advice_obeys_the_rules_and_publishes_forecasts(spark, odd, players, tmp_path):
    rows = weekly.weekly_recommendations(spark, odd, out=str(tmp_path)).collect()
    squads = {r.entry: r for r in weekly.managers_squads(spark, odd).collect()}
    assert {r.entry for r in rows} == squads.keys() and len(rows) == len(squads)
    assert storage.read_version(spark, f"{tmp_path}/predictions").count() > 0
    optimal = [r for r in rows if r.status == "optimal"]
    assert optimal and any(r.objective > 0 for r in optimal)
    for r in optimal:
        own = dict(zip(squads[r.entry].squad, squads[r.entry].squad_prices or [None] * 15))
        chosen = r.first_team + r.bench
        price = lambda e: players[e]["now_cost"] if own.get(e) is None else own[e]
        assert len(set(chosen)) == 15 and sum(map(price, chosen)) <= r.total_budget
        assert Counter(players[e]["element_type"] for e in chosen) == {1: 2, 2: 5, 3: 5, 4: 3}
        assert max(Counter(players[e]["team"] for e in chosen).values()) <= 3
        assert set(own) - set(r.transfers_out) | set(r.transfers_in) == set(chosen)
