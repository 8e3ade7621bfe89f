"""Players owned together and managers who look alike, against counts over all squads."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gaffer.operators import patterns

from tests import plain


@pytest.fixture(scope="module")
def squads(odd):
    return {entry: {p["element"] for p in body["picks"] if p.get("element") is not None}
            for entry, (_, body) in plain.newest_public_squads(odd).items()}


def test_groups_owned_together_match_counts(spark, odd, squads):
    least = 0.1
    n = len(squads)
    have = lambda ids: sum(set(ids) <= s for s in squads.values())
    level, frequent = [(e,) for e in sorted(set().union(*squads.values()))], {}
    while level:
        level = [g for g in level if have(g) >= least * n - 1e-9]
        frequent |= {g: have(g) for g in level}
        level = sorted({tuple(sorted({*a, *b})) for a, b in combinations(level, 2) if len({*a, *b}) == len(a) + 1})
    got = {(tuple(r.owned), r.also): r for r in patterns.players_owned_together(spark, odd, least).collect()}
    assert set(got) == {(tuple(x for x in g if x != also), also) for g in frequent if len(g) > 1 for also in g}
    for (owned, also), r in got.items():
        assert r.owners == frequent[tuple(sorted({*owned, also}))] and r.share == pytest.approx(r.owners / n)
        assert r.confidence == pytest.approx(r.owners / frequent[owned])
        assert r.lift == pytest.approx(r.confidence * n / frequent[(also,)])


def test_look_alikes_are_all_pairs(spark, odd, squads):
    for least in (10, 7):
        pairs = {(a, b, len(squads[a] & squads[b])) for a, b in combinations(sorted(squads), 2) if len(squads[a] & squads[b]) >= least}
        rows = patterns.look_alike_managers(spark, odd, least).collect()
        assert len(rows) == len(pairs) and {tuple(r) for r in rows} == pairs


def test_sets_of_any_size_meet(spark):
    """Made-up sets of up to 20 members, many equal or nearly so."""
    import random
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(30), rng.randrange(3, 20))) for _ in range(200)]
    frame = spark.createDataFrame(list(enumerate(sets)), "set long, ids array<long>")
    expected = {(a, b, len(set(sets[a]) & set(sets[b]))) for a, b in combinations(range(200), 2) if len(set(sets[a]) & set(sets[b])) >= 9}
    assert {tuple(r) for r in patterns.similar_sets(frame, 9).collect()} == expected
    assert patterns.similar_sets(frame.where(F.lit(False)), 9).count() == 0


def test_no_table_that_grows_with_the_managers_is_broadcast(spark, odd, capsys):
    frame = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [2, 3, 4, 5])], "set long, ids array<long>")
    patterns.similar_sets(frame, 3).explain()
    patterns.look_alike_managers(spark, odd).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
