"""Suggested players, transfer flows and active managers, against plain computations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaffer.operators import activity, flows, patterns, suggestions

from tests import plain


def share_found(suggested, missing):
    return sum(missing[e] in s for e, s in suggested.items()) / len(missing)


def as_lists(rows):
    out = defaultdict(dict)
    for r in rows:
        assert r.rank not in out[r.entry]
        out[r.entry][r.rank] = r.element
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in out.values())
    return {e: [x[i] for i in sorted(x)] for e, x in out.items()}


def most_owned(squads, number=10):
    order = [e for e, _ in Counter(p for s in squads.values() for p in s).most_common()]
    return {entry: [p for p in order if p not in s][:number] for entry, s in squads.items()}


def test_everyone_gets_as_many_players_as_there_are(spark, odd):
    squads = {e: {p["element"] for p in body["picks"] if p.get("element") is not None}
              for e, (_, body) in plain.newest_public_squads(odd).items()}
    everyone = set().union(*squads.values())
    got = as_lists(suggestions.transfer_suggestions(spark, odd).collect())
    for entry, squad in squads.items():
        mine = got.get(entry, [])
        assert len(set(mine)) == len(mine) == min(10, len(everyone - squad)) and set(mine) <= everyone - squad


def test_missing_players_are_found_more_often_than_by_ownership(spark):
    """Made-up squads, each mostly from one of four groups of players."""
    rng = random.Random(5)
    full = {e: set(rng.sample(range(e % 4 * 30, e % 4 * 30 + 30), 12)) | set(rng.sample(range(120, 200), 3)) for e in range(2000)}
    missing = {e: rng.choice(sorted(s)) for e, s in full.items()}
    left = {e: s - {missing[e]} for e, s in full.items()}
    frame = spark.createDataFrame([(e, sorted(s)) for e, s in left.items()], "entry long, ids array<long>")
    found = share_found(as_lists(suggestions.suggest_players(frame).collect()), missing)
    assert found > 0.35 > 3 * share_found(most_owned(left), missing)


def test_missing_players_of_landed_squads(spark, data_dir):
    squads = {r.entry: set(r.ids) for r in patterns.current_squads(spark, f"{data_dir}/sf0.1").where("size(ids) > 1").collect()}
    rng = random.Random(7)
    missing = {e: rng.choice(sorted(s)) for e, s in squads.items()}
    left = {e: s - {missing[e]} for e, s in squads.items()}
    frame = spark.createDataFrame([(e, sorted(s)) for e, s in left.items()], "entry long, ids array<long>")
    found = share_found(as_lists(suggestions.suggest_players(frame).collect()), missing)
    assert found >= 0.9 * share_found(most_owned(left), missing)


def test_squads_of_any_kind_get_suggestions(spark):
    rows = [(1, [1, 2, 3]), (2, []), (3, list(range(1, 40))), (4, [1, 99])]
    frame = spark.createDataFrame(rows, "entry long, ids array<long>")
    for learned in (2000, 2):
        got = as_lists(suggestions.suggest_players(frame, 10, learned).collect())
        assert {e: len(x) for e, x in got.items()} == {1: 10, 2: 10, 3: 1, 4: 10} and got[3] == [99]
        assert got[2][0] == 1
    assert suggestions.suggest_players(frame.where("entry = 1")).count() == 0
    assert suggestions.suggest_players(frame.where("entry = 2")).count() == 0
    assert suggestions.suggest_players(frame.where(F.lit(False))).count() == 0


def test_moves_and_later_owners_match_a_matrix(spark):
    positions = {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 1}
    squads = {(1, 1): [1, 3, 4], (1, 2): [2, 3, 5], (1, 4): [2, 5, 6], (2, 1): [1, 3, 4], (2, 2): [7, 5, 6], (3, 5): [1, 3, 5]}
    frame = spark.createDataFrame([(*k, v) for k, v in squads.items()], "entry long, event long, ids array<long>")
    types = spark.createDataFrame(list(positions.items()), "element long, element_type long")
    moves, held = flows.moves_between(frame, types)
    got = {(r.sold, r.bought): r.moves for r in moves.collect()}
    assert got == {(1, 2): 1, (4, 5): 1.5, (3, 6): 1.5, (1, 7): 1, (3, 5): 0.5, (4, 6): 0.5}
    times = {r.sold: r.held for r in held.collect()}
    assert times == {1: 2, 2: 1, 3: 3, 4: 2, 5: 1}
    step = np.eye(8)
    for (sold, bought), n in got.items():
        step[sold, bought] += n / times[sold]
        step[sold, sold] -= n / times[sold]
    start = np.array([0, 5, 1, 4, 4, 0, 0, 2.0])
    owners = spark.createDataFrame([(i, float(x)) for i, x in enumerate(start) if x], "element long, owners double")
    rates = moves.join(held, "sold").select("sold", "bought", (F.col("moves") / F.col("held")).alias("rate"))
    later = np.zeros(8)
    for r in flows.owners_after(owners, rates, 3).collect():
        later[r.element] = r.owners
    assert later == pytest.approx(start @ np.linalg.matrix_power(step, 3))


def test_flows_of_landed_squads(spark, sf01, data_dir):
    assert flows.transfer_flows(spark, sf01).count() == 0  # no manager has squads of two gameweeks there
    rows = flows.transfer_flows(spark, f"{data_dir}/sf0.1").collect()
    assert rows and len({(r.sold, r.bought) for r in rows}) == len(rows)
    assert all(r.sold != r.bought and 0 < r.rate <= 1 + 1e-9 and r.owners_later >= 0 for r in rows)


def test_active_managers_of_any_range(spark, sf01):
    seen = defaultdict(set)
    for r in plain.rows(sf01, "optimise_requests"):
        seen[plain.naive(r["submitted_at"]).date()].add(r["entry"])
    got = activity.active_managers_any_range(spark, sf01).collect()
    assert {(r.first_day, r.last_day) for r in got} == {(d - timedelta(days=n - 1), d) for d in seen for n in (1, 7, 28)}
    for r in got:
        exact = len(set().union(*(seen.get(r.first_day + timedelta(days=i), set()) for i in range((r.last_day - r.first_day).days + 1))))
        assert r.managers == pytest.approx(exact, rel=0.05, abs=1)


def test_requests_may_come_late_and_repeated(spark, tmp_path):
    table = str(tmp_path / "managers")
    ranges = spark.createDataFrame([(date(2031, 1, 1), date(2031, 1, 3)), (date(2031, 2, 1), date(2031, 2, 1))], "first_day date, last_day date")
    assert [r.managers for r in activity.active_managers(spark, table, ranges).collect()] == [0, 0]
    requests = spark.range(300).select(F.col("id").alias("entry"), F.expr("timestamp'2031-01-01 12:00:00' + make_dt_interval(int(id % 3))").alias("submitted_at"))
    for batch in (requests.where("entry >= 100"), requests.where("entry < 200"), requests.where(F.lit(False))):
        activity.add_requests(batch, table)
    got = {r.first_day: r.managers for r in activity.active_managers(spark, table, ranges).collect()}
    assert got[date(2031, 1, 1)] == pytest.approx(300, rel=0.02) and got[date(2031, 2, 1)] == 0
