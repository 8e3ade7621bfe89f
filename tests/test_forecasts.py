"""Feature rows, tuned models, forecast ranges, price risks and reconciled totals against plain computations."""

import json
import math
import random
from datetime import datetime, timedelta

import pytest

from gaffer import schemas as S
from gaffer.operators import features as FE
from gaffer.operators import gamestate as G
from gaffer.operators import reconcile

from tests import plain


def form(matches):
    """Mean of each statistic over the last ten matches, nulls left out."""
    out = []
    for s in S.FORM_STATS:
        values = [plain.to_num(m.get(s)) for m in matches[-10:] if plain.to_num(m.get(s)) is not None]
        out.append(sum(values) / len(values) if values else None)
    return out


def flags(kickoff):
    t = plain.ts(kickoff)
    return None if t is None else (t.isoweekday() == 7, t.isoweekday() < 6)


def test_feature_rows_match_plain(spark, odd):
    season, trained, coming = "2031/32", {}, {}
    attributes = {s: plain.latest_snapshots(odd, s, strict=False) for s in ("2029/30", "2030/31", season)}
    for (s, element), body in plain.newest_valid_summaries(odd).items():
        who = attributes[s].get(element)
        if who is None:
            continue
        history = sorted(body["history"], key=lambda h: (plain.ts(h["kickoff_time"]) or datetime.min, h["fixture"]))
        for i, h in enumerate(history):
            trained[(s, element, h["fixture"])] = (who["team"], h["opponent_team"], h["was_home"], flags(h["kickoff_time"]), form(history[:i]))
        for x in body["fixtures"] if s == season else []:
            if x["event"] is not None:
                other = x["team_a"] if x["is_home"] else x["team_h"]
                coming[(element, x["id"])] = (who["team"], other, x["is_home"], flags(x["kickoff_time"]), form(history))

    def compare(rows, expected, key):
        assert len(rows) == len(expected)
        for r in rows:
            team, other, home, day, means = expected[tuple(r[k] for k in key)]
            assert (r.team, r.opponent_team, r.was_home) == (team, other, home)
            assert day is None or (r.was_sunday, r.was_weekday) == day
            assert all(plain.close(r[c], m) for c, m in zip(S.FORM_COLUMNS, means))

    compare(FE.train_features(spark, odd).collect(), trained, ("season", "element", "fixture"))
    compare(FE.predict_features(spark, odd).collect(), coming, ("element", "fixture"))
    newest = max(t for t, (s, _) in plain.bootstrap_payloads(odd).items() if s == season)
    current = plain.current_event(plain.bootstrap_payloads(odd)[newest][1]["events"])
    future = FE.future_rows(spark, odd).collect()
    events = {(r.element, r.fixture): r.event for r in FE.predict_features(spark, odd).collect()}
    assert {(r.element, r.fixture) for r in future} == {k for k, e in events.items() if e > current}


def test_readers_parse_only_what_they_return(spark, odd):
    for query in (G.current_event, G.scan_calendar, G.deadline_soon, G.list_player_ids):
        plan = query(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        assert "web_name" not in plan and "creativity" not in plan


@pytest.fixture
def prices(spark, tmp_path):
    """Made-up game states of 200 players, whose prices follow the balance of transfers."""
    rng = random.Random(5)
    cost, rows = [50] * 200, []
    for day in range(9):
        elements = []
        for i in range(200):
            incoming, outgoing = rng.randrange(10_000), rng.randrange(10_000)
            elements.append({"id": i, "now_cost": cost[i], "transfers_in_event": incoming, "transfers_out_event": outgoing,
                             "selected_by_percent": "1.5", "web_name": "x"})
            cost[i] += (incoming - outgoing > 5000) - (outgoing - incoming > 5000)
        rows.append((datetime(2031, 9, 1) + timedelta(day), datetime(2031, 9, 1), "2031/32", json.dumps({"events": [], "elements": elements})))
    schema = "fetched_at timestamp, landed_at timestamp, season string, body string"
    spark.createDataFrame(rows[:8] + rows[:2], schema).write.parquet(f"{tmp_path}/bootstrap_payloads.parquet")
    return str(tmp_path), cost_after(rows[7], rows[8])


def cost_after(before, after):
    first, then = ({e["id"]: e["now_cost"] for e in json.loads(r[3])["elements"]} for r in (before, after))
    return {i: then[i] - first[i] for i in first}


def test_totals_are_reconciled(spark, odd):
    payloads = sorted(plain.bootstrap_payloads(odd, strict=True).items())
    read = {}
    for r in plain.rows(odd, "summary_payloads"):
        body = plain.parse(r["body"])
        if body and isinstance(body.get("history"), list) and isinstance(body.get("fixtures"), list):
            key, t = (r["season"], r["element"]), plain.naive(r["fetched_at"])
            if key not in read or t > read[key][0]:
                read[key] = (t, body["history"])
    expected = {}
    for (season, element), (t, history) in read.items():
        for at, (s, body) in payloads:
            current = [e for e in body["events"] if e["is_current"]]
            row = [e for e in body["elements"] if e["id"] == element]
            if s == season and at <= t and row and current and current[-1]["finished"]:
                for name in reconcile.STATISTICS:
                    done = sum(plain.to_num(h.get(name), int) or 0 for h in history if h["round"] <= current[-1]["id"])
                    expected[(season, element, name)] = (current[-1]["id"], row[0][name], done)
    got = {(r.season, r.element, r.statistic): (r.event, r.reported, r.summed) for r in reconcile.reconcile_player_totals(spark, odd).collect()}
    assert got == expected and got
