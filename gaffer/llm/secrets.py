"""Find secrets in texts by rules and by a small character network.

Rules find credentials with a tell-tale name, cloud access keys and long
hexadecimal strings.  What they find in a corpus labels its other findings: a
convolutional network over characters learns from them how a secret and its
surroundings look, and then judges every string of letters and digits that no
rule covers.  Half of the network's lessons are cut short and put into other
surroundings, so that it doesn't just look for the names and lengths that the rules know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import ship_package, table_path

ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "learned")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20
# What the network judges: strings of at least this many such characters, with a letter and a digit.
LEAST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST)
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")

# Characters seen before a candidate, of its beginning, and after it.
BEFORE, INSIDE, AFTER = 24, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
# Places in a window are padding, a character outside printable ASCII, or one of its 95.
SYMBOLS, REACH, FILTERS = 97, 5, 24
# Up to this many findings are learned from in one task; more are shared among at most so many tasks.
LESSONS, TASKS = 12_000, 16
# Outputs are counted in steps of this size to set thresholds, up to a size beyond which chances hardly change.
FINE, FAR = 1 / 256, 64
EPOCHS, BATCH, RATE = 12, 128, 0.01
# Share of held-out secrets that a threshold must let through.
RECALL = 0.99
# With fewer held-out secrets of a shape, the threshold of all holds for it.
LEAST_OF_SHAPE = 20
SCORED_AT_ONCE = 4_096


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the rules find, in order; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, rules: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, known)`` of strings that may be secrets; ``known`` if a rule covers part of them."""
    at = 0
    for m in CANDIDATE.finditer(text):
        if MIXED.search(m[0]):
            while at < len(rules) and rules[at][2] <= m.start():
                at += 1
            yield m.start(), m.end(), any(start < m.end() and end > m.start() for start, _, end in rules[at:at + 4])


def window(text: str, start: int, end: int) -> str:
    """A candidate's beginning and surroundings, with zero characters where there is no text."""
    before, inside, after = text[max(0, start - BEFORE):start], text[start:min(end, start + INSIDE)], text[end:end + AFTER]
    return before.rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + after.ljust(AFTER, "\0")


def symbols(windows: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), dtype=np.uint32).reshape(-1, LENGTH)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1)).astype(np.int64)


def hexadecimal(x: np.ndarray) -> np.ndarray:
    """Whether a window's candidate has only hexadecimal digits: the shape that has a threshold of its own."""
    inside = x[:, BEFORE:BEFORE + INSIDE]
    digit = (inside >= ord("0") - 30) & (inside <= ord("9") - 30) | (inside >= ord("a") - 30) & (inside <= ord("f") - 30)
    return (digit | (inside == 0)).all(axis=1)


@dataclass
class Network:
    """One convolution over characters, the greatest and mean answer of each filter, and a weighted sum."""
    filters: np.ndarray   # by offset, symbol and filter
    bias: np.ndarray
    weights: np.ndarray
    level: np.ndarray
    # A finding's chance is the logistic function of scale * output + offset.
    scale: float = 1.0
    offset: float = 0.0
    thresholds: dict = field(default_factory=dict)
    lessons: int = 0      # findings learned from, or held out to calibrate

    def answers(self, x: np.ndarray) -> np.ndarray:
        places = x.shape[1] - REACH + 1
        out = self.filters[0][x[:, :places]] + self.bias
        for i in range(1, REACH):
            out += self.filters[i][x[:, i:i + places]]
        return np.maximum(out, 0)

    def outputs(self, x: np.ndarray) -> np.ndarray:
        parts = [self.answers(x[a:a + SCORED_AT_ONCE]) for a in range(0, len(x), SCORED_AT_ONCE)]
        return np.concatenate([np.concatenate([p.max(axis=1), p.mean(axis=1)], axis=1) @ self.weights + self.level for p in parts])

    def chances(self, outputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * outputs + self.offset, -500, 500)))

    def accepts(self, x: np.ndarray) -> np.ndarray:
        return self.chances(self.outputs(x)) >= np.where(hexadecimal(x), self.thresholds[True], self.thresholds[False])


SHAPES = [(REACH, SYMBOLS, FILTERS), (FILTERS,), (2 * FILTERS,), (1,)]


def parts(state: np.ndarray) -> list[np.ndarray]:
    """A network's values, then the means and squares of their recent gradients, as views of one array."""
    ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES * 3])
    return [x.reshape(shape) for x, shape in zip(np.split(state, ends[:-1]), SHAPES * 3)]


def untrained(seed: int) -> np.ndarray:
    rng, state = np.random.default_rng(seed), np.zeros(3 * sum(int(np.prod(shape)) for shape in SHAPES), np.float32)
    filters, _, weights, *_ = parts(state)
    filters[:] = rng.standard_normal(filters.shape) * 0.1
    weights[:] = rng.standard_normal(weights.shape) * 0.1
    return state


def train(state: np.ndarray, step: int, x: np.ndarray, y: np.ndarray, secrets: float, seed: int) -> int:
    """Improve a network once by every lesson, by gradient descent with momentum scaled by recent gradients.

    ``secrets`` is their share of all lessons.  Changes ``state`` and returns the number of steps made so far.
    """
    every = parts(state)
    values, means, squares = every[:4], every[4:8], every[8:]
    net = Network(*values)
    # Both labels count alike, however rare secrets are.
    share = np.where(y == 1, 0.5 / secrets, 0.5 / (1 - secrets)).astype(np.float32)
    places = LENGTH - REACH + 1
    order = np.random.default_rng(seed + step).permutation(len(x))
    for at in range(0, len(x), BATCH):
        rows = order[at:at + BATCH]
        seen, n = x[rows], len(rows)
        answers = net.answers(seen)
        peak = answers.argmax(axis=1)
        pooled = np.concatenate([np.take_along_axis(answers, peak[:, None], axis=1)[:, 0], answers.mean(axis=1)], axis=1)
        error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.level, -50, 50))) - y[rows]) * share[rows] / n
        back = error[:, None] * net.weights
        grad = np.repeat(back[:, None, FILTERS:] / places, places, axis=1)
        np.put_along_axis(grad, peak[:, None], np.take_along_axis(grad, peak[:, None], axis=1) + back[:, None, :FILTERS], axis=1)
        grad = np.where(answers > 0, grad, 0).reshape(-1, FILTERS)
        filters = np.empty_like(net.filters)
        for i in range(REACH):
            chosen = np.zeros((len(grad), SYMBOLS), np.float32)
            chosen[np.arange(len(grad)), seen[:, i:i + places].ravel()] = 1
            filters[i] = chosen.T @ grad
        step += 1
        for v, m, s, g in zip(values, means, squares, (filters, grad.sum(axis=0), pooled.T @ error, error.sum(keepdims=True))):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return step


def calibrate(net: Network, out: np.ndarray, y: np.ndarray, shape: np.ndarray, count: np.ndarray) -> None:
    """Turn outputs into chances, and set the thresholds: even odds, or less where RECALL of held-out secrets needs it.

    ``count`` says how many held-out findings have an output, label and shape.
    """
    yes, no = count[y == 1].sum(), count[y == 0].sum()
    target = np.where(y == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    design, at = np.stack([out, np.ones_like(out)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method, with a little weight on the start
        p = 1 / (1 + np.exp(-np.clip(design @ at, -50, 50)))
        slope = design.T @ (count * (p - target)) + 1e-3 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((design * (count * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    if np.isfinite(at).all() and at[0] > 0:
        net.scale, net.offset = map(float, at)

    def lowest(chosen: np.ndarray) -> float:
        order = np.flatnonzero(chosen)[np.argsort(out[chosen])]
        if not len(order):
            return 0.5
        so_far = np.cumsum(count[order])
        at = order[np.searchsorted(so_far, int((so_far[-1] - 1) * (1 - RECALL)), side="right")]
        return min(0.5, float(net.chances(out[at])))

    for which in (True, False):
        own = (y == 1) & (shape == which)
        net.thresholds[which] = lowest(own if count[own].sum() >= LEAST_OF_SHAPE else y == 1)


def labelled_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(window, secret)`` of every different candidate in the texts; rules decide which are secrets."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(window(t, a, b), known) for t in batch["text"].to_pylist() if t for a, b, known in candidates(t, rule_findings(t))]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in out], pa.string()), pa.array([k for _, k in out], pa.bool_())],
                                             ["window", "secret"])

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(find, "window string, secret boolean").distinct()


def lessons(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels; half get the surroundings of a finding that is no secret, and are cut short."""
    x, y = symbols(batch["window"].to_pylist()), np.array(batch["secret"].to_pylist(), dtype=np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    moved, harmless = np.arange(len(x)) % 2 == 0, np.flatnonzero(y == 0)
    inside = (np.arange(LENGTH) >= BEFORE) & (np.arange(LENGTH) < BEFORE + INSIDE)
    if len(harmless):
        x[moved] = np.where(inside, x, x[rng.choice(harmless, len(x))])[moved]
    x[inside & moved[:, None] & (np.arange(LENGTH) >= BEFORE + rng.integers(LEAST, INSIDE + 1, (len(x), 1)))] = 0
    return x, y


def fit_network(docs: DataFrame, text: str = "text", seed: int = 0) -> Network | None:
    """Learn from all different findings in the texts; a quarter, chosen by hash, is held out to calibrate.

    Each task improves the same network by its share of the findings, and after each
    round the next starts from their mean.  None if a label has fewer than eight findings.
    """
    ship_package(docs.sparkSession)
    found = staged(labelled_findings(docs, text).withColumn("place", F.xxhash64("window")), "findings")
    sizes = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < 8:
        return None
    n = sum(sizes.values())
    share, held = sizes[True] / n, F.pmod("place", F.lit(4)) == 0
    learned = found.where(~held).repartition(min(TASKS, -(-n // LESSONS))).sortWithinPartitions("place", "window", "secret")
    state, step = untrained(seed), 0

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, at, seen = state.copy(), step, 0
        for batch in batches:
            if batch.num_rows:
                x, y = lessons(batch, seed)
                at, seen = train(mine, at, x, y, share, seed), seen + len(y)
        if seen:
            yield pa.RecordBatch.from_pydict({"state": [mine.tobytes()], "step": [at], "seen": [seen]})

    for _ in range(EPOCHS):
        found_by = learned.mapInArrow(improve, "state binary, step long, seen long").collect()
        if found_by:
            seen = [r.seen for r in found_by]
            state = np.average([np.frombuffer(r.state, np.float32) for r in found_by], axis=0, weights=seen).astype(np.float32)
            step = max(r.step for r in found_by)
    net = Network(*parts(state)[:4], lessons=sum(r.seen for r in found_by))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = lessons(batch, seed)
                out = np.floor(np.clip(net.outputs(x), -FAR, FAR) / FINE).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"out": out, "secret": y == 1, "shape": hexadecimal(x)})

    counts = found.where(held).mapInArrow(judge, "out long, secret boolean, shape boolean").groupBy("out", "secret", "shape").count()
    rows = counts.orderBy("out", "secret", "shape").collect()
    column = lambda name, kind: np.array([r[name] for r in rows], dtype=kind)
    calibrate(net, column("out", float) * FINE, column("secret", int), column("shape", bool), column("count", float))
    net.lessons += sum(r["count"] for r in rows)
    return net


def find_secrets(docs: DataFrame, network: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of each row's whole text: ``key`` and ``findings`` (``start``, ``end``, ``kind``, ``text``), in order.

    Places count code points, and ends are exclusive.  Kinds are ``assign``,
    ``access`` and ``hex`` by rule, and ``learned`` for what the network adds where
    no rule found anything.  A null or empty text has no findings; every row of a
    repeated id gives a row.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("text", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, open_ = [], []
            texts = batch["text"]
            for row, t in enumerate(texts):
                t = t.as_py() or ""
                rules = rule_findings(t)
                found.append([(a, k, b, t[a:b]) for a, k, b in rules])
                if network:
                    open_ += [(row, a, b, t[a:b], window(t, a, b)) for a, b, known in candidates(t, rules) if not known]
            if open_:
                for (row, a, b, secret, _), yes in zip(open_, network.accepts(symbols([o[4] for o in open_]))):
                    if yes:
                        found[row].append((a, len(KINDS) - 1, b, secret))
            lists = [[{"start": a, "end": b, "kind": KINDS[k], "text": s} for a, k, b, s in sorted(f)] for f in found]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(lists, pa.list_(item))], ["key", "findings"])

    out = rows.mapInArrow(find, f"key {kind}, findings array<struct<start:long,end:long,kind:string,text:string>>")
    return out.withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; the digest covers what rules found."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = find_secrets(docs, fit_network(docs))
    places = lambda findings: F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    ruled = F.filter("findings", lambda x: x["kind"] != "learned")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(places(ruled).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("findings")).alias("spans"))
