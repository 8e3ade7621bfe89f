"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its best neighbours so far.  A round introduces all
neighbours of a vector to each other, since a neighbour's neighbour is likely a
neighbour too, and each keeps the best it has met.  The lists start from vectors
that fall on the same side of many random planes.

In a dense group the lists fill up with its own members, and links that lead out of
it find no room.  So the lists of linked vectors are enlarged: they get new places,
which only vectors of other groups may take, until no full group finds another.
Each linked group is then compared in blocks of bounded size, which yields exact
counts and group ids but no list of pairs.  A brute-force check of a sample measures
which share of a vector's links was found; if too little, the search goes on with
more planes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.llm.components import connected_components
from gaffer.llm.staging import staged
from gaffer.session import ship_package, table_path

PLANES = 40
# Consecutive vectors that are introduced to each other at the start.
LEAF = 256
# Members of a linked group compared at once.
CHUNK = 512
# Vectors compared with all others to measure recall.
AUDITED = 2048
# Expected number of starting orders in which two vectors just similar enough come near each other.
MEETINGS = 3
# Lists hold half-precision similarities; links this much below the threshold are compared exactly.
SLACK = 0.01


def unit_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, copies, near, exact)`` of each different direction's first vector, and which ids it stands for.

    Vectors that are null, zero, or hold a null or non-finite component are left
    out.  Shorter vectors count as ending in zeros.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where("id is not null and vector is not null").where(usable)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.zeros((len(batch), width))
            for row, v in zip(units, batch["vector"]):
                row[:len(v)] = v.values.to_numpy()
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([u.tobytes() for u in units], pa.binary())], ["id", "exact"])

    return rows.mapInArrow(scale, "id long, exact binary")


def _matrix(values: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype=kind).reshape(len(values), -1)


def _best(ids: np.ndarray, near: np.ndarray, groups: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of some vectors its k best of other groups among them, as columns u, v and similarity."""
    if len(ids) < 2:
        return ids[:0], ids[:0], np.zeros(0, np.float32)
    near = near.astype(np.float32)
    sims = near @ near.T
    sims[groups[:, None] == groups[None, :]] = -2
    k = min(k, len(ids) - 1)
    at = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    u, v, s = np.repeat(ids, k), ids[at].ravel(), np.take_along_axis(sims, at, axis=1).ravel()
    return u[s > -2], v[s > -2], s[s > -2]


def _edges(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["u", "v", "s"])


def trees_for(rows: int, threshold: float) -> int:
    """Number of starting orders, so that vectors at the threshold are expected to meet MEETINGS times.

    They fall on the same side of a plane with a chance that their angle gives, and
    must do so until only a leaf of vectors is left.
    """
    planes = max(0.0, math.log2(max(rows, 1) / LEAF))
    return math.ceil(MEETINGS * (1 - math.acos(min(1.0, threshold)) / math.pi) ** -planes)


def first_lists(nodes: DataFrame, k: int, trees: int, seed: int) -> DataFrame:
    """Edges ``(u, v, s)`` between vectors next to each other in orders by the signs of random projections."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch["near"], np.float16).astype(np.float32)
            planes = np.random.default_rng(seed).standard_normal((near.shape[1], trees, PLANES)).astype(np.float32)
            for tree in range(trees):
                place = (near @ planes[:, tree] > 0) @ (1 << np.arange(PLANES))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), tree, np.int32)), pa.array(place), batch["id"], batch["group"], batch["near"]],
                    ["tree", "place", "id", "group", "near"])

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups, near = batch["id"].to_numpy(), batch["group"].to_numpy(), _matrix(batch["near"], np.float16)
            if len(ids):
                yield _edges([_best(ids[a:a + LEAF], near[a:a + LEAF], groups[a:a + LEAF], k) for a in range(0, len(ids), LEAF)])

    placed = nodes.select("id", "group", "near").mapInArrow(place, "tree int, place long, id long, group long, near binary")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash spreads vectors of one place, however many there are.
    order = ["tree", "place", F.xxhash64("id", "tree")]
    return placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(introduce, "u long, v long, s float")


def _longest(edges: DataFrame, of: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(of).orderBy(F.desc("s"), F.xxhash64("u", "v")))
    return edges.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def descend(nodes: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """One round: introduce the neighbours of every vector, in either direction, to each other."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch["met"]:
                met = row.values
                found.append(_best(met.field("v").to_numpy(), _matrix(met.field("near"), np.float16), met.field("group").to_numpy(), 3))
            if found:
                yield _edges(found)

    both = lists.unionByName(lists.select(F.col("v").alias("u"), F.col("u").alias("v"), "s")).distinct()
    met = _longest(both, "u", 2 * k).join(nodes.select(F.col("id").alias("v"), "group", "near"), "v")
    met = met.groupBy("u").agg(F.collect_list(F.struct("v", "group", "near")).alias("met")).select("met")
    new = met.mapInArrow(introduce, "u long, v long, s float")
    return _longest(lists.unionByName(new).groupBy("u", "v").agg(F.max("s").alias("s")), "u", k)


def _linked(links: np.ndarray) -> np.ndarray:
    """The first row reachable from each row of a symmetric link matrix."""
    first = np.arange(len(links))
    while True:
        lower = np.minimum(first, np.where(links, first, len(links)).min(axis=1))
        if (lower == first).all():
            return first
        first = lower


def compare_groups(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Exact links within each group, as ``(id, n, first)``: how many vectors link to it, and a linked id.

    Groups are cut into chunks, and every two chunks meet in a row of their own.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for cell in batch["members"]:
                rows = cell.values
                ids, chunk, copies = (rows.field(c).to_numpy() for c in ("id", "chunk", "copies"))
                exact = _matrix(rows.field("exact"), np.float64)
                links = exact @ exact.T >= threshold
                np.fill_diagonal(links, False)
                if chunk.min() != chunk.max():  # pairs within a chunk are counted where it meets itself
                    links &= chunk[:, None] != chunk[None, :]
                out.append((ids, links @ copies, ids[_linked(links)]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "n", "first"])

    chunks = groups.groupBy("component_id").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    rows = groups.join(chunks, "component_id").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    rows = rows.join(nodes.select("id", "copies", "exact"), "id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    cells = rows.groupBy("component_id", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b")).agg(
        F.collect_list(F.struct("id", "chunk", "copies", "exact")).alias("members"))
    return cells.select("members").mapInArrow(compare, "id long, n long, first long")


def recall(nodes: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Mean share of a vector's links that were found, by comparing AUDITED vectors with every vector.

    Each vector counts alike, so a large group doesn't hide what small ones miss.
    """
    sample = nodes.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "exact").toPandas()
    if not len(sample):
        return 1.0
    ids, asked = sample["id"].to_numpy(), np.stack([np.frombuffer(x) for x in sample["exact"]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            for a in range(0, len(batch), LEAF * 4):
                part = batch.slice(a, LEAF * 4)
                links = asked @ _matrix(part["exact"], np.float64).T >= threshold
                links &= ids[:, None] != part["id"].to_numpy()[None, :]
                true += links @ part["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(true)], ["id", "true"])

    true = nodes.select("id", "copies", "exact").mapInArrow(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    share = F.coalesce("n", F.lit(0)) / F.col("true")
    found = true.where(F.col("true") > 0).join(counted, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if found is None else found


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, k: int = 10, rounds: int = 2, least_recall: float = 0.97,
                    passes: int = 12, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``, true for
    that smallest id.  Vectors without a direction (null, zero, non-finite) link
    with nothing.  Equal vectors are one node with a count.  No pair below the
    threshold is ever linked.  The search goes on until groups larger than a list
    no longer find each other and a sample has ``least_recall`` of its links.  If
    that takes more than ``passes`` passes, it raises an error.
    """
    ship_package(vectors.sparkSession)
    usable = staged(unit_vectors(vectors, key, vector), "vectors")
    nodes = usable.groupBy("exact").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch["exact"], np.float64).astype(np.float16)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in near], pa.binary())],
                                             [*batch.schema.names, "near"])

    nodes = staged(nodes.mapInArrow(halve, "exact binary, id long, copies long, near binary"), "vectors")
    trees, grouped, edges = trees_for(nodes.count(), threshold), nodes.withColumn("group", F.col("id")), None
    for attempt in range(passes):
        start = first_lists(grouped, k, trees, seed=attempt)
        lists = staged(_longest(start.groupBy("u", "v").agg(F.max("s").alias("s")), "u", k), "lists")
        for _ in range(rounds if attempt == 0 else 1):
            lists = staged(descend(grouped, lists, k), "lists")
        new = lists.where(F.col("s") >= threshold - SLACK).select("u", "v")
        full = grouped.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > k).select("group")
        member = grouped.join(full, "group").select("id")
        bridges = new.join(member.withColumnRenamed("id", "u"), "u", "left_semi").join(
            member.withColumnRenamed("id", "v"), "v", "left_semi")
        # After the first pass all groups are new, and none has been asked for others yet.
        open_ = attempt == 0 and not new.isEmpty() or not bridges.isEmpty()
        edges = new if edges is None else edges.unionByName(new)
        groups = staged(connected_components(edges, "u", "v"), "groups")
        grouped = staged(nodes.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id"), "vectors")
        if open_:
            continue
        links = staged(compare_groups(nodes, groups, threshold), "links")
        counted = links.groupBy("id").agg(F.sum("n").alias("n"))
        found = recall(nodes, counted, threshold)
        if found >= least_recall:
            break
        trees *= 2
    else:
        raise ArithmeticError(f"links between vectors are still missing after {passes} passes")
    groups = connected_components(links, "id", "first")
    found = nodes.select("id", "copies", "exact").join(counted, "id", "left").join(groups, "id", "left").select(
        "exact", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    found = usable.join(found, "exact").select("id", "n_links", "component_id").distinct()
    ids = vectors.select(F.col(f"`{key}`").cast("long").alias("id"))
    return ids.join(found, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "embeddings")))
