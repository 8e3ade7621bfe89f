"""Where transfers lead: from which player to which, and who gains in the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.sources import payloads as P
from gaffer.sources import storage as ST


def moves_between(squads: DataFrame, positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Moves between players ``(sold, bought, moves)``, and how often each was held before one, ``(sold, held)``.

    ``squads`` has ``entry``, ``event`` and ``ids``.  Each squad is compared with the
    manager's previous one.  A player is replaced by one of the same position
    (``positions``: ``element``, ``element_type``); if several of a position are
    bought at once, each gets an equal part of the move.
    """
    before = F.lag("ids").over(Window.partitionBy("entry").orderBy("event"))
    steps = ST.staged(squads.withColumn("before", before).where("before is not null"), "steps")
    side = lambda ids, sold: F.transform(ids, lambda x: F.struct(x.alias("element"), F.lit(sold).alias("sold")))
    changes = F.concat(side(F.array_except("before", "ids"), True), side(F.array_except("ids", "before"), False))
    changed = steps.select("entry", "event", F.inline(changes)).join(positions, "element", "left")
    of = lambda sold: F.collect_list(F.when(F.col("sold") == sold, F.col("element")))
    swaps = changed.groupBy("entry", "event", "element_type").agg(of(True).alias("out"), of(False).alias("in")).where("size(in) > 0")
    moves = swaps.select("in", F.explode("out").alias("sold")).select("sold", F.explode("in").alias("bought"), (1 / F.size("in")).alias("part"))
    held = steps.select(F.explode("before").alias("sold")).groupBy("sold").agg(F.count("*").alias("held"))
    return moves.groupBy("sold", "bought").agg(F.sum("part").alias("moves")), held


def owners_after(owners: DataFrame, rates: DataFrame, gameweeks: int) -> DataFrame:
    """Owners ``(element, owners)`` after some gameweeks in which the share ``rate`` of ``sold``'s go to ``bought``."""
    leaving = rates.groupBy("sold").agg(F.sum("rate").alias("rate"))
    stay = leaving.select("sold", F.col("sold").alias("bought"), (1 - F.col("rate")).alias("rate"))
    steps = ST.staged(rates.select("sold", "bought", "rate").unionByName(stay), "rates")
    for _ in range(gameweeks):
        # Whoever is never sold keeps all owners.
        moved = owners.join(steps, owners["element"] == steps["sold"], "left").select(
            F.coalesce("bought", "element").alias("element"), (F.col("owners") * F.coalesce("rate", F.lit(1.0))).alias("owners"))
        owners = ST.staged(moved.groupBy("element").agg(F.sum("owners").alias("owners")), "owners")
    return owners


def transfer_flows(spark: SparkSession, root: str, gameweeks: int = 10) -> DataFrame:
    """Which players managers move to from each player, and how many own those now and later.

    ``moves`` counts the managers who replaced ``sold`` by ``bought`` from one fetched
    gameweek to their next, and ``rate`` is their share of all who held ``sold``.
    ``owners_later`` is how many would own ``bought`` after ``gameweeks`` more
    gameweeks if managers went on moving at these rates.
    """
    ids = F.filter(F.transform("p.picks", lambda x: x["element"].try_cast("bigint")), lambda x: x.isNotNull())
    squads = ST.staged(P.public_squads_by_event(spark, root).where("event is not null").select(
        "entry", "event", F.array_distinct(ids).alias("ids")), "squads")
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), None)
    positions = P.latest_snapshots(spark, root, season=season, columns=["element_type"]).select("element", "element_type")
    moves, held = moves_between(squads, ST.staged(positions, "positions"))
    rates = ST.staged(moves.join(held, "sold").select("sold", "bought", "moves", (F.col("moves") / F.col("held")).alias("rate")), "moves")
    newest = squads.groupBy("entry").agg(F.max_by("ids", "event").alias("ids"))
    now = ST.staged(newest.select(F.explode("ids").alias("element")).groupBy("element").agg(F.count("*").cast("double").alias("owners")), "owners")
    of = lambda owners, name: owners.select(F.col("element").alias("bought"), F.col("owners").alias(name))
    both = of(now, "owners_now").join(of(owners_after(now, rates, gameweeks), "owners_later"), "bought", "full")
    filled = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
    return rates.join(both, "bought", "left").select(
        "sold", "bought", "moves", "rate", F.coalesce("owners_now", F.lit(0.0)).cast("bigint").alias("owners_now"), filled("owners_later"))
