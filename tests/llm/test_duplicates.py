"""Near-duplicate documents and embeddings, and exact search, against brute force."""

import math
import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from gaffer.llm import bitslices, neighbours, simhash
from gaffer.llm.components import connected_components


def groups(ids, linked):
    """Smallest id reachable from each, by repeated passes."""
    low = dict(zip(ids, ids))
    while True:
        new = {i: min([low[i], *(low[j] for j in linked[i])]) for i in ids}
        if new == low:
            return low
        low = new


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(i, 5) for i in range(6, 60)] + [(7, 7), (None, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_simhash_equals_its_definition_and_finds_every_close_pair(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "ONE two"]
    for _ in range(150):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    bits = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    close = {i: [j for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2] for i in bits}
    expected = groups(list(bits), close)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", expected[i]) for i in bits}


def test_no_table_that_grows_with_the_documents_is_broadcast(spark, capsys):
    prints = spark.range(50).select(F.xxhash64("id").alias("bits"))
    simhash.close_fingerprints(prints, 2).explain()
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    simhash.near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_anchors_of_close_fingerprints_always_meet():
    rng = np.random.default_rng(1)
    bits = rng.integers(-2**63, 2**63 - 1, 300)
    for flips in (1, 2):
        other = bits.copy()
        for _ in range(flips):
            other ^= np.int64(1) << rng.integers(0, 63, len(bits))
        rows, visited = simhash.anchors(other, 2)
        seen = set(zip(rows.tolist(), visited.tolist()))
        rows, home = simhash.anchors(bits, 0)
        assert len(rows) == len(bits) and seen >= set(zip(rows.tolist(), home.tolist()))


def vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((4, 16))
    near = [c + rng.standard_normal(16) * 0.15 for c in centre for _ in range(40)]
    rows = [v.tolist() for v in [*near, *rng.standard_normal((200, 16))]]
    rows += [rows[0]] * 30 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, []]
    return rows, spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, id string")


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_embedding_links_equal_brute_force(spark):
    rows, frame = vectors(spark)
    ids = [i for i, v in enumerate(rows) if usable(v) and any(v)]
    units = np.array([rows[i] for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    linked = {i: [j for j, yes in zip(ids, row) if yes and i != j] for i, row in zip(ids, links)} | {
        i: [] for i in range(len(rows)) if i not in ids}
    low = groups(list(linked), linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.near_duplicates(frame).collect()}
    assert got == {i: (len(linked[i]), low[i], low[i] == i) for i in linked}


def test_top_matches_equal_brute_force(spark):
    rows, frame = vectors(spark)
    ids = [i for i, v in enumerate(rows) if usable(v)]
    whole = np.floor(np.array([rows[i] for i in ids]) * 1024).astype(int)
    got = {}
    for r in bitslices.top_matches(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {}
    for at, i in enumerate(ids):
        if i % 20 == 0:
            scores = whole @ whole[at]
            best = sorted((-s, j) for s, j in zip(scores.tolist(), ids) if j != i)[:5]
            expected[i] = [(j, -s) for s, j in best]
    assert got == expected


def test_top_matches_of_very_large_components(spark):
    rows = [[300_000.0, 1.0], [1.0, 2.0], [-5e9, 7.0], [1e300, 0.0], [0.5, 0.5], [4e8, -3e8]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    whole = [[max(min(math.floor(1024 * x), 1 << 61), -(1 << 61)) for x in row] for row in rows]
    for q in range(len(rows)):
        got = [(r.vec_id, r.score) for r in bitslices.top_matches(frame, F.col("vec_id") == q, k=9).orderBy("rank").collect()]
        scores = sorted((-sum(a * b for a, b in zip(whole[q], row)), i) for i, row in enumerate(whole) if i != q)
        # Scores beyond a long are given as the nearest one, and then tie.
        assert got == [(i, -s) for s, i in sorted((min(max(s, 1 - (1 << 63)), 1 << 63), i) for s, i in scores)]


def test_dense_groups_that_touch_are_one(spark):
    """Two groups of close vectors, each far larger than a list, with some links between them."""
    rng = np.random.default_rng(7)
    first, other = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    second = 0.87 * first + np.sqrt(1 - 0.87 ** 2) * other
    rows = np.array([c + rng.standard_normal(64) * 0.025 for c in (first, second) for _ in range(400)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = rows @ rows.T >= 0.9
    np.fill_diagonal(links, False)
    assert links[:400, :400].sum(axis=1).min() > 300 and 0 < links[:400, 400:].sum() < 20_000
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicates(frame).collect()}
    low = groups(range(800), {i: np.flatnonzero(row).tolist() for i, row in enumerate(links)})
    assert got == {i: (int(links[i].sum()), low[i]) for i in range(800)} and set(low.values()) == {0}


def test_isolated_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(8)
    rows = rng.standard_normal((20_000, 64)).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    away = rows[:2000] + rng.standard_normal((2000, 64)).astype(np.float32) * 0.05
    group = rows[-1] + rng.standard_normal((1500, 64)).astype(np.float32) * 0.01
    table = pd.DataFrame({"embedding": [*rows, *away, *group]}).rename_axis("vec_id").reset_index()
    got = neighbours.near_duplicates(spark.createDataFrame(table)).where("vec_id between 20000 and 21999").toPandas()
    true = (rows[:2000] * away / np.linalg.norm(away, axis=1, keepdims=True)).sum(axis=1) >= 0.9
    assert true.sum() > 1500 and (got.n_links[got.vec_id.isin(20_000 + np.flatnonzero(true))] > 0).mean() >= 0.97
