"""Repair the structure of conversations by the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Its rows may be kept, given another role, deleted, and
empty turns inserted.  The states that a conversation passes through after each
row and each edit form a lattice; a bidirectional Dijkstra search finds the
cheapest way through it, and among equally cheap ones the edits whose initials
sort first.

A conversation is searched in segments of bounded length: each yields the best
edits between every state before it and every state after it, and those are
joined in order.  So a very long conversation is spread over many tasks, and no
task ever holds the texts of a whole one: they stream past in order, and only the
running digest is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import ship_package

SEGMENT = 256
# States by what was said last: nothing, the system's turn, a user's, an assistant's.
STATES, START, ENDS = range(4), 0, (0, 3)
# From a state, the role initial that may come next and the state it leads to; a system turn only opens.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
# The user's or assistant's turn that may come next, which is what other edits than keeping put there.
DUE = {0: "u", 1: "u", 2: "a", 3: "u"}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What a row's code says: its role initial, or this if it must go; upper case if it is truncated.
GONE = "-"


def steps(codes: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits possible before row ``at`` in a state: cost, initial, and the row and state they lead to."""
    yield INSERT, "I", at, NEXT[state][DUE[state]]
    if at == len(codes):
        return
    yield DELETE, "D", at + 1, state
    code = codes[at]
    if code != GONE:
        role, extra = code.lower(), TRUNCATED * code.isupper()
        yield REROLE + extra, "R", at + 1, NEXT[state][DUE[state]]
        if role in NEXT[state]:
            yield KEEP + extra, "K", at + 1, NEXT[state][role]


@lru_cache(maxsize=50_000)
def cheapest(codes: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and edits of the best way from a state before the rows to one after them; None if there is none.

    Two searches, from the start and back from the end, go on until no cheaper or
    equally cheap crossing can turn up.  Labels are costs and the least edits of
    that cost.  Edits that cost nothing always pass a row, so with equal costs
    taken in the order of rows, a node's label is final when it is taken.
    """
    back: dict[tuple[int, int], list[tuple[int, str, tuple[int, int]]]] = {}
    for at in range(len(codes) + 1):
        for state in STATES:
            for cost, edit, row, then in steps(codes, at, state):
                back.setdefault((row, then), []).append((cost, edit, (at, state)))

    def ahead(node: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
        return ((cost, edit, (row, then)) for cost, edit, row, then in steps(codes, *node))

    first, last = (0, start), (len(codes), end)
    labels = ({first: (0, "")}, {last: (0, "")})
    heaps = ([(0, 0, first)], [(0, 0, last)])
    taken: tuple[set, set] = (set(), set())
    best = float("inf") if first != last else 0
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heappop(heaps[side])
        if node in taken[side]:
            continue
        taken[side].add(node)
        mine, others = labels[side], labels[1 - side]
        edits = mine[node][1]
        for more, edit, other in (back.get(node, ()) if side else ahead(node)):
            label = (cost + more, edit + edits if side else edits + edit)
            if other not in mine or label < mine[other]:
                if other not in mine or label[0] < mine[other][0]:
                    heappush(heaps[side], (label[0], -other[0] if side else other[0], other))
                mine[other] = label
                if other in others:
                    best = min(best, label[0] + others[other][0])
    crossings = [(c + labels[1][node][0], edits + labels[1][node][1]) for node, (c, edits) in labels[0].items() if node in labels[1]]
    return min(crossings, default=None)


def joined(segments: list[dict]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the best ways through its segments, in order."""
    best = {START: (0, "")}
    for segment in segments:
        after: dict[int, tuple[int, str]] = {}
        for way in segment:
            if way["start"] in best:
                cost, edits = best[way["start"]]
                label = (cost + way["cost"], edits + way["edits"])
                after[way["end"]] = min(label, after.get(way["end"], label))
        best = after
    return min(best[end] for end in ENDS if end in best)


def marked(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows ``(conv, at, turn, role, text)`` numbered in order, with what is wrong with them.

    ``fault`` is the first of: ``blank``, ``duplicate`` (an earlier row has the same
    role and text) and ``truncated`` (no full stop, exclamation or question mark at
    the end).  ``code`` tells the search about the row, ``new_turn`` whether its turn
    differs from the one before, and ``illegal`` whether its role can't follow.
    """
    value = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{key}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"), value(role).alias("role"),
                        value(text).alias("text"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    initial = F.substring("role", 1, 1)
    rows = rows.select("*", F.row_number().over(order).alias("at"), initial.alias("initial"),
                       F.lag(initial).over(order).alias("before"), F.lag("turn").over(order).alias("turn_before"))
    ending = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), -1, 1)
    fault = F.when(ending == "", "blank").when(F.col("again"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault)
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.select(
        "conv", "at", "turn", "role", "text", "fault", code.alias("code"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"))


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of each segment between all states that it may begin and end in."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            codes = "".join(x["code"] for x in row["codes"])
            starts, ends = ([START] if row["segment"] == 0 else STATES), (ENDS if row["segment"] == row["last"] else STATES)
            found = [(s, e, cheapest(codes, s, e)) for s in starts for e in ends]
            out.append([{"start": s, "end": e, "cost": best[0], "edits": best[1]} for s, e, best in found if best])
        ways = pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["segment"], ways], ["conv", "segment", "ways"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [joined([x["ways"] for x in segments]) for segments in batch["segments"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv"], pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.string())],
                                         ["conv", "cost", "audit"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits to each conversation's rows as they pass, and hash what is left.

    The first row of a conversation (``at`` 0) carries its edits.
    """
    conv, digest, edits, done, state, lines = None, None, "", 0, START, 0

    def say(role: str, text: str) -> None:
        nonlocal lines
        digest.update((("\n" if lines else "") + role + ":" + text).encode())
        lines += 1

    def insert() -> None:
        nonlocal done, state
        while done < len(edits) and edits[done] == "I":
            say(ROLES[DUE[state]], "")
            state, done = NEXT[state][DUE[state]], done + 1

    for batch in batches:
        out = []
        for key, at, role, text in zip(*[batch[c].to_pylist() for c in ("conv", "at", "role", "text")]):
            if at == 0:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest, edits, done, state, lines = key, hashlib.sha256(), text, 0, START, 0
                insert()
                continue
            edit, done = edits[done], done + 1
            if edit != "D":
                initial = role[:1] if edit == "K" else DUE[state]
                say(role if edit == "K" else ROLES[initial], text)
                state = NEXT[state][initial]
            insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], batch["conv"].type), pa.array([h for _, h in out])], ["conv", "sha"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], batch["conv"].type), pa.array([digest.hexdigest()])], ["conv", "sha"])


def repair(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns per conversation: ``gaps`` in the turn numbers, rows that are
    ``blank``, ``duplicate`` or ``truncated``, ``illegal`` successions of roles,
    the ``cost`` of the repair, ``audit`` (the edits' initials in order) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.  Rows are ordered by
    turn, then role and text; a null turn comes first, a null role or text counts
    as one space.  Repeated rows are duplicates.  ``conversations`` may name more
    conversations, which get zeros, no edits and the digest of nothing if they have
    no rows.  A null id is a conversation like any other.
    """
    ship_package(turns.sparkSession)
    rows = staged(marked(turns, key, turn, role, text), "turns")
    segment = F.floor((F.col("at") - 1) / SEGMENT).cast("int")
    counts = rows.groupBy("conv").agg(
        (F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_if("new_turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.max(segment).alias("last"))
    counts = staged(counts, "conversations")
    conv = dict((f.name, f.dataType.simpleString()) for f in rows.schema)["conv"]
    cut = rows.groupBy("conv", segment.alias("segment")).agg(F.array_sort(F.collect_list(F.struct("at", "code"))).alias("codes"))
    last = counts.select(F.col("conv").alias("c"), "last")
    cut = cut.join(last, F.col("conv").eqNullSafe(F.col("c"))).select("conv", "segment", "last", "codes")
    ways = cut.mapInArrow(_ways, f"conv {conv}, segment int, ways array<struct<start:int,end:int,cost:long,edits:string>>")
    segments = ways.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", "ways"))).alias("segments"))
    audits = segments.mapInArrow(_join, f"conv {conv}, cost long, audit string")
    if conversations is not None:
        named = conversations.select(F.col(f"`{key}`").alias("c")).distinct()
        audits = named.join(audits, F.col("c").eqNullSafe(F.col("conv")), "left").select(
            F.col("c").alias("conv"), F.coalesce("cost", F.lit(0)).alias("cost"), F.coalesce("audit", F.lit("")).alias("audit"))
    audits = staged(audits, "audits")
    heads = audits.select("conv", F.lit(0).alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    stream = heads.unionByName(rows.select("conv", "at", "role", "text")).repartition("conv").sortWithinPartitions("conv", "at")
    digests = stream.mapInArrow(_digests, f"conv {conv}, sha string")
    found = [counts.withColumnRenamed("conv", "c1"), digests.withColumnRenamed("conv", "c2")]
    out = audits.join(found[0], F.col("conv").eqNullSafe(F.col("c1")), "left").join(found[1], F.col("conv").eqNullSafe(F.col("c2")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return out.select(F.col("conv").alias(key), *numbers, "audit", F.col("sha").alias("repaired_sha256"))
