"""Fixture runs per club against a plain-Python count."""

import json

import pyarrow.parquet as pq

from gaffer.operators import history as H

from tests import plain


def body_of(row):
    try:
        return json.loads(row["body"] or "null")
    except ValueError:
        return None


def test_fixture_runs_match_plain(spark, odd):
    season = "2031/32"
    chosen = plain.newest_valid_summaries(odd, season)
    fetched = {}
    for r in pq.read_table(f"{odd}/summary_payloads.parquet").to_pylist():
        if r["season"] == season and chosen.get((season, r["element"])) == body_of(r):
            fetched[r["element"]] = max(r["fetched_at"], fetched.get(r["element"], r["fetched_at"]))
    sides = {}
    for (_, element), d in chosen.items():
        for x in d["fixtures"]:
            home = x["is_home"]
            team, opponent = (x["team_h"], x["team_a"]) if home else (x["team_a"], x["team_h"])
            row = (x["event"], x["kickoff_time"] or "", x["id"], opponent, x["difficulty"])
            sides.setdefault(team, []).append((fetched[element], x["id"], row))
    seen = {}
    for team, items in sides.items():
        newest = max(at for at, _, _ in items)
        seen |= {(team, i): row for at, i, row in items if at == newest and row[0] is not None}
    by_team = {}
    for (team, _), row in seen.items():
        by_team.setdefault(team, []).append(row)
    got = {r["team"]: r for r in H.fixture_run_difficulty(spark, odd, 5, season).collect()}
    assert set(got) == set(by_team)
    for team, rows in by_team.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        first = rows[:5]
        assert got[team]["opponents"] == [r[3] for r in first]
        assert plain.close(got[team]["mean_difficulty"], sum(r[4] for r in first) / len(first))
