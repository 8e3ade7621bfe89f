"""Mix sources to target weights along a tree of domains, languages and sources.

A token budget flows from the root to the leaves in proportion to the weights of
siblings.  A node never gets more than its documents can fill in the allowed
number of epochs; what it can't take goes to its siblings first, and only what
all of them can't take goes back to the level above.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import table_path

LEVELS = ("domain", "lang", "source")
# Sources outside this list are curated collections.
SOURCE_DOMAINS = {"src0": "crawl"}
# Weight among siblings of each node, by its path; nodes not named weigh 1.
WEIGHTS = {
    "crawl": 0.3, "curated": 0.7,
    "crawl/en": 0.6, "crawl/de": 0.15, "crawl/fr": 0.15, "crawl/es": 0.1,
    "curated/en": 0.6, "curated/de": 0.15, "curated/fr": 0.15, "curated/es": 0.1,
}
# Slots of a leaf's shuffled order; only the one in which its quota ends is sorted row by row.
SLOTS = 4096
# UTF-8 bytes of a token, about: four letters of English, or one character of a script without spaces.
BYTES_PER_TOKEN = 4


def _lookup(values: Mapping[str, object], key: Column, default: object) -> Column:
    if not values:
        return F.lit(default)
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, key), F.lit(default))


def leaf_quotas(leaves: DataFrame, levels: int, weights: Mapping[str, float], budget: float, epochs: int) -> DataFrame:
    """Tokens due from each leaf.

    ``leaves`` has columns ``n0``, ``n1``... (the node at each level) and
    ``tokens``.  Among siblings the due amount is weight times a common level,
    or the node's capacity if that is less.  Nodes of weight 0 get nothing.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    names = [f"n{i}" for i in range(levels)]
    given = None
    for depth in range(levels):
        here, above = names[:depth + 1], names[:depth]
        level = nodes.groupBy(*here).agg(F.sum("capacity").alias("capacity"))
        level = level.withColumn("weight", _lookup(weights, F.concat_ws("/", *here), 1.0).cast("double"))
        level = level.where("weight > 0 and capacity > 0")
        level = level.join(given, above) if above else level.withColumn("due_above", F.lit(float(budget)))
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        filling = siblings.orderBy(F.col("capacity") / F.col("weight"), here[-1])
        earlier = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        # The common level if this node and all harder to fill share what the earlier ones leave.
        level = level.withColumn("common", (F.col("due_above") - earlier) / still)
        full = F.col("capacity") <= F.col("common") * F.col("weight")
        level = level.withColumn("full", full).withColumn(
            "settled", F.max(F.when(~F.col("full"), F.col("common"))).over(siblings))
        due = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("settled"))
        given = level.select(*here, due.alias("due_above"))
    return leaves.join(given.withColumnRenamed("due_above", "due"), names)


def mix(docs: DataFrame, levels: tuple[Column, ...], weights: Mapping[str, float], budget_share: float = 1.0,
        epochs: int = 4, seed: int = 0, key: str = "doc_id", text: str = "text", epoch: str | None = "epoch",
        tokens: Column | None = None) -> DataFrame:
    """Choose documents, repeated over epochs, so that token shares follow the weights.

    The budget is ``budget_share`` times the tokens of all texts.  ``tokens`` counts
    them for each row; without it they are estimated from the text's bytes, which
    also suits languages without spaces.  Every epoch
    shuffles a leaf's documents anew by a seeded hash of their ids.  A leaf gives
    whole epochs while its quota lasts, then those documents of the next epoch
    that begin before the quota ends.  Input columns are kept; ``epoch`` counts
    from 0 (None leaves it out).  Null nodes form a node of their own; a leaf
    without any token gives nothing; rows of one id are chosen together.
    """
    n = len(levels)
    names = [f"n{i}" for i in range(n)]
    nodes = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(name) for name, c in zip(names, levels)]
    estimate = F.ceil(F.octet_length(F.col(f"`{text}`")) / BYTES_PER_TOKEN)
    size = F.coalesce(estimate if tokens is None else tokens, F.lit(0)).cast("long")
    rows = staged(docs.select(*nodes, F.col(f"`{key}`").alias("id"), size.alias("size")), "mixing")
    leaves = rows.groupBy(*names).agg(F.sum("size").alias("tokens")).where("tokens > 0")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    quotas = leaf_quotas(leaves, n, weights, total * budget_share, epochs)
    whole = F.floor(F.col("due") / F.col("tokens") + 1e-9)
    quotas = quotas.select(*names, whole.cast("int").alias("whole"), (F.col("due") - whole * F.col("tokens")).alias("rest"))
    quotas = staged(quotas, "quotas")

    place = lambda id_: F.xxhash64(F.lit(seed), F.col("whole"), id_)
    slot = F.shiftrightunsigned(F.col("place"), 64 - SLOTS.bit_length() + 1).cast("int")
    placed = rows.join(quotas.where("rest > 0"), names).withColumn("place", place(F.col("id"))).withColumn("slot", slot)
    filled = placed.groupBy(*names, "slot", "rest").agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("before", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
    last = filled.where("before < rest").groupBy(*names).agg(F.max_by(F.struct("slot", "before"), "slot").alias("last"))
    last = last.select(*names, "last.slot", "last.before")
    inside = Window.partitionBy(*names).orderBy(_unsigned("place")).rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.join(last, [*names, "slot"]).withColumn(
        "start", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    ends = ends.where("start < rest").groupBy(*names).agg(F.max(_unsigned("place")).alias("end"))
    plan = quotas.join(ends, names, "left").select(
        *[F.col(x).alias(f"__{x}") for x in names], "whole", F.col("end").alias("__end"))
    plan = staged(plan, "quotas")

    match = [node.eqNullSafe(F.col(f"__{x}")) for node, x in zip(nodes, names)]
    joined = docs.alias("d").join(plan.withColumnRenamed("whole", "__whole"), match)
    at = F.xxhash64(F.lit(seed), F.col("__whole"), F.col(f"d.`{key}`"))
    times = F.col("__whole") + F.coalesce((_unsigned(at) <= F.col("__end")).cast("int"), F.lit(0))
    times = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c != epoch]
    return joined.select(*kept, F.explode(times).alias(epoch or "__epoch")).drop("__epoch")


def _unsigned(value: Column | str) -> Column:
    """Order signed longs as if unsigned, so that slots and places agree."""
    value = F.col(value) if isinstance(value, str) else value
    return value.bitwiseXOR(F.lit(-(1 << 63)))


def document_levels() -> tuple[Column, ...]:
    """Domain, language and source of a document."""
    return _lookup(SOURCE_DOMAINS, F.coalesce("source", F.lit("")), "curated"), F.col("lang"), F.col("source")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix: which documents are read in which epoch, with their place in the tree."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    mixed = mix(docs, document_levels(), WEIGHTS)
    return mixed.select("doc_id", "epoch", document_levels()[0].alias("domain"), "lang", "source", "n_chars")
