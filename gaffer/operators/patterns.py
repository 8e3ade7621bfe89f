"""What squads have in common: players owned together, managers who look alike, and players to suggest."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.sources import payloads as P
from gaffer.sources import storage as ST


def current_squads(spark: SparkSession, root: str) -> DataFrame:
    """``(entry, ids)``: the different players of each manager's newest public squad, ascending."""
    ids = F.transform("p.picks", lambda x: x["element"].try_cast("bigint"))
    return P.newest_public_squads(spark, root).select("entry", F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).alias("ids"))


# ------------------------------------------------------------ owned together

def players_owned_together(spark: SparkSession, root: str, least_share: float = 0.05) -> DataFrame:
    """Groups of players whom at least ``least_share`` of all managers own, one row per group and member.

    ``owned`` are the group's other players and ``also`` the member.  ``owners`` have
    the whole group, ``confidence`` is their share of those who have ``owned``, and
    ``lift`` compares that with the share of all managers who have ``also``.
    """
    squads = ST.staged(current_squads(spark, root).select("ids"), "squads")
    n = squads.count()
    least = max(1, ceil(Fraction(str(least_share)) * n))
    # Half a squad less than needed, so that rounding never shuts out a group with exactly the least share.
    groups = FPGrowth(itemsCol="ids", minSupport=(least - 0.5) / max(n, 1)).fit(squads).freqItemsets
    groups = ST.staged(groups.select(F.array_sort("items").alias("items"), F.col("freq").alias("owners")), "groups")
    members = groups.where(F.size("items") > 1).select("items", "owners", F.explode("items").alias("also"))
    members = members.withColumn("owned", F.array_remove("items", F.col("also")))
    rest = groups.select(F.col("items").alias("owned"), F.col("owners").alias("have_owned"))
    alone = groups.where(F.size("items") == 1).select(F.col("items")[0].alias("also"), F.col("owners").alias("have_also"))
    confidence = F.col("owners") / F.col("have_owned")
    return members.join(rest, "owned").join(alone, "also").select(
        "owned", "also", "owners", (F.col("owners") / n).alias("share"), confidence.alias("confidence"),
        (confidence / (F.col("have_also") / n)).alias("lift"))


# --------------------------------------------------------------- look-alikes

# Squads are compared if they agree in so many of their rarest players.
AGREEING = 3


def similar_sets(sets: DataFrame, least: int, agreeing: int = AGREEING) -> DataFrame:
    """Pairs ``(a, b, shared)`` of different sets ``(set, ids)`` with at least ``least`` common members; complete.

    Members are ordered from the rarest on.  Two sets of sizes m and n with that many
    in common agree in ``agreeing`` of the first m - least + agreeing and n - least +
    agreeing of them, so only sets with an equal combination of that many rare
    members meet, and no large group gathers around a popular one.  Each set has
    dozens of combinations, which size estimates don't show: the merge join keeps
    them from being broadcast.
    """
    agreeing = min(agreeing, least)
    items = sets.select("set", F.explode("ids").alias("id"))
    counts = items.groupBy("id").agg(F.count("*").alias("n"))
    ordered = items.join(counts, "id").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("n", "id"))).alias("x")).select(
        "set", F.transform("x", lambda x: x["id"]).alias("ids"), (F.size("x") - least + agreeing).alias("first")).where(F.size("ids") >= least)
    ordered = ST.staged(ordered, "sets")
    longest = ordered.agg(F.max("first")).first()[0] or 0
    places = F.array(*[F.array(*map(F.lit, c)) for c in combinations(range(longest), agreeing)]) if longest else F.array().cast("array<array<int>>")
    fitting = F.filter(places, lambda c: F.element_at(c, -1) < F.col("first"))
    keys = F.transform(fitting, lambda c: F.xxhash64(F.transform(c, lambda i: F.get("ids", i))))
    keyed = ordered.select("set", "ids", F.explode(keys).alias("key"))
    other = keyed.select(F.col("set").alias("b"), F.col("ids").alias("other"), "key")
    shared = F.size(F.array_intersect("ids", "other"))
    return keyed.hint("merge").join(other, "key").where(F.col("set") < F.col("b")).select(
        F.col("set").alias("a"), "b", shared.cast("bigint").alias("shared")).where(F.col("shared") >= least).distinct()


def look_alike_managers(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """Pairs of managers with at least ``least`` players in common, and how many; no pair is missed.

    Managers with equal squads are compared with others once.  Tables with a row per
    manager are never broadcast.
    """
    squads = ST.staged(current_squads(spark, root).where(F.size("ids") >= least), "squads")
    sets = ST.staged(squads.groupBy("ids").agg(F.min("entry").alias("set")), "sets")
    owners = squads.join(sets.hint("merge"), "ids").select("entry", "set", F.size("ids").cast("bigint").alias("size"))
    pairs = similar_sets(sets, least)
    of = lambda side: owners.select(F.col("set").alias(side), F.col("entry").alias(f"entry_{side}")).hint("merge")
    unlike = pairs.join(of("a"), "a").join(of("b"), "b").select(
        F.least("entry_a", "entry_b").alias("entry_a"), F.greatest("entry_a", "entry_b").alias("entry_b"), "shared")
    equal = owners.hint("merge").join(owners.select("set", F.col("entry").alias("entry_b")), "set").where("entry < entry_b").select(
        F.col("entry").alias("entry_a"), "entry_b", F.col("size").alias("shared"))
    return unlike.unionByName(equal)


# Checking SQL (DuckDB dialect) over the landed tables registered as views.
LOOK_ALIKE_MANAGERS_SQL = """
WITH newest AS (
  SELECT entry, arg_max(body, fetched_at) AS body FROM public_picks
  WHERE json_valid(body) AND json_type(body, '$.picks') = 'ARRAY' GROUP BY entry
),
owned AS (
  SELECT DISTINCT entry, CAST(unnest(json_extract(body, '$.picks[*].element')) AS BIGINT) AS element FROM newest
)
SELECT a.entry AS entry_a, b.entry AS entry_b, count(*) AS shared
FROM owned a JOIN owned b ON a.element = b.element AND a.entry < b.entry
GROUP BY ALL HAVING count(*) >= 10
"""
