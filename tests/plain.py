"""Independent plain-Python implementations used by the tests.

They read the landed tables with pyarrow and parse bodies with ``json``, one
row at a time, so they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def to_num(x, kind=float):
    if x is None:
        return None
    try:
        v = float(x)
    except (TypeError, ValueError):
        return None
    if kind is int:
        return int(v) if v == int(v) else None
    return v


def ts(text):
    if text is None:
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def naive(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


DECIMALS = ["creativity", "ep_next", "ep_this", "form", "ict_index", "influence", "points_per_game",
            "selected_by_percent", "threat", "value_form", "value_season"]


def bootstrap_payloads(root, strict=False):
    """Distinct usable game-state payloads as (fetched_at, season, body dict)."""
    out = {}
    for r in rows(root, "bootstrap_payloads"):
        d = parse(r["body"])
        if d is None or not isinstance(d.get("elements"), list) or not isinstance(d.get("events"), list):
            continue
        if strict and any(e.get(f) is not None and to_num(e.get(f)) is None for e in d["elements"] for f in DECIMALS):
            continue
        out[naive(r["fetched_at"])] = (r["season"], d)
    return out


def current_event(events):
    cur = [e for e in events if e.get("is_current") is True]
    return cur[-1]["id"] if cur else 0


def latest_snapshots(root, season, strict=True):
    """element -> element dict from the newest payload of ``season`` listing it."""
    best = {}
    for t, (s, d) in sorted(bootstrap_payloads(root, strict).items()):
        if s != season:
            continue
        for e in d["elements"]:
            best[e["id"]] = e
    return best


def newest_valid_summaries(root, season=None):
    best = {}
    for r in rows(root, "summary_payloads"):
        if season and r["season"] != season:
            continue
        d = parse(r["body"])
        if d is None or not isinstance(d.get("history"), list) or not isinstance(d.get("fixtures"), list):
            continue
        key = (r["season"], r["element"])
        t = naive(r["fetched_at"])
        if key not in best or t > best[key][0]:
            best[key] = (t, d)
    return {k: v[1] for k, v in best.items()}


def stand_in(root, season):
    """(element, event) -> list of scores."""
    out = defaultdict(list)
    for (s, el), d in newest_valid_summaries(root, season).items():
        played = [h for h in d["history"] if (to_num(h.get("minutes"), int) or 0) > 0]
        pts = [to_num(h.get("total_points")) for h in played if to_num(h.get("total_points")) is not None]
        score = sum(pts) / len(pts) if pts else 0.0
        for h in d["history"]:
            if to_num(h.get("round"), int) is not None:
                out[(el, to_num(h.get("round"), int))].append(score)
        for x in d["fixtures"]:
            if x.get("event") is not None:
                out[(el, int(x["event"]))].append(score)
    return out


def candidate_pool(root, season, a=5, b=8):
    preds = stand_in(root, season)
    snap = latest_snapshots(root, season)
    out = {}
    for el, e in snap.items():
        ss = [s for (pe, ev), scores in preds.items() if pe == el and a <= ev <= b for s in scores]
        chance = e.get("chance_of_playing_next_round")
        prob = (100 if chance is None else chance) / 100
        avg = (sum(ss) / (b - a + 1)) * prob if ss else 0.0
        out[el] = {"element": el, "element_type": e["element_type"], "value": e["now_cost"], "team": e["team"],
                   "average_points": avg}
    return out


def newest_public_squads(root):
    best = {}
    for r in rows(root, "public_picks"):
        d = parse(r["body"])
        if d is None or not isinstance(d.get("picks"), list):
            continue
        t = naive(r["fetched_at"])
        if r["entry"] not in best or t > best[r["entry"]][0]:
            best[r["entry"]] = (t, r["event"], d)
    return {k: (v[1], v[2]) for k, v in best.items()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
