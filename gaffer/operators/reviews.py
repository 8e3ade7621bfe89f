"""Looking at managers' squads: warnings before a deadline, and what past gameweeks earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators import history as H
from gaffer.operators.squads import MIN_START, QUOTAS, SQUAD_SIZE, STARTERS
from gaffer.sources import payloads as P


def coming_gameweek(spark: SparkSession, root: str, season: str) -> DataFrame:
    """One row ``event``: the gameweek flagged next in the season's newest usable payload; null if none is."""
    payloads = P.valid_bootstrap(spark, root, strict=True).where(F.col("season") == season)
    event = P.next_event_of(F.col("p.events"))["id"].try_cast("bigint")
    return payloads.agg(F.max_by(event, F.col("fetched_at")).alias("event"))


def squad_alerts(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Squad players who may miss the coming gameweek, or whose club has no match in it.

    A player without a stated chance of playing counts as fit.  Without a coming
    gameweek there is nothing to warn of.
    """
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    players = P.latest_snapshots(spark, root, season=season, strict=True, columns=[
        "team", "safe_web_name", "chance_of_playing_next_round", "news"]).drop("season")
    # One value, so that the players to warn of are known before squads are read.
    players = players.join(F.broadcast(coming_gameweek(spark, root, season).where("event is not null")))
    matches = H.blank_double_gameweeks(spark, root, season)
    doubtful = players.join(matches, ["team", "event"], "left").where("chance_of_playing_next_round < 100 or n_fixtures = 0")
    return P.current_public_picks(spark, root).drop("event").join(doubtful, "element").select(
        "entry", "position", "element", "event", "is_captain", "safe_web_name", "chance_of_playing_next_round",
        "n_fixtures", "news")


def _scores(members: Column, element_type: int) -> Column:
    """Scores of a squad's members in one position, highest first."""
    own = F.filter(members, lambda m: m["element_type"] == element_type)
    return F.sort_array(F.transform(own, lambda m: m["score"]), asc=False)


def _best_points(members: Column) -> Column:
    """What the best legal eleven of a whole squad earns with its best player counted twice.

    ``members`` is an array of (element_type, score).  Every position's best
    players fill its minimum, the best of the others the remaining places, so the
    best player of all is always among them.
    """
    def total(scores: Column) -> Column:
        return F.aggregate(scores, F.lit(0).cast("bigint"), lambda a, x: a + x)

    of = {t: _scores(members, t) for t in QUOTAS}
    fixed = [total(F.slice(of[t], 1, n)) for t, n in MIN_START.items()]
    rest = F.concat(*[F.slice(of[t], n + 1, QUOTAS[t]) for t, n in MIN_START.items() if t != 1])
    rest = F.sort_array(rest, asc=False)
    free = total(F.slice(rest, 1, STARTERS - sum(MIN_START.values())))
    return sum(fixed, free) + F.array_max(F.transform(members, lambda m: m["score"]))


def gameweek_review(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Points of each manager's gameweeks: earned, left on the bench, and the most the squad could earn.

    ``best_points`` and ``missed`` are null for squads that aren't complete.
    """
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    picks = P.public_squads_by_event(spark, root).select("entry", "event", F.explode_outer("p.picks").alias("x")).select(
        "entry", "event", *P.pick_columns(F.col("x"), ("element", "multiplier")))
    scores = H.gameweek_points(spark, root).where(F.col("season") == season).select("event", "element", "points")
    types = P.latest_snapshots(spark, root, season=season, strict=True, columns=["element_type"]).select("element", "element_type")
    rows = picks.join(scores, ["event", "element"], "left").join(types, "element", "left").select(
        "entry", "event", "element", "element_type", F.coalesce("multiplier", F.lit(0)).alias("multiplier"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("score"))
    squads = rows.groupBy("entry", "event").agg(
        F.sum(F.col("multiplier") * F.col("score")).alias("points"),
        F.sum(F.when(F.col("multiplier") == 0, F.col("score")).otherwise(0)).alias("bench_points"),
        F.size(F.collect_set("element")).alias("players"), F.collect_list(F.struct("element_type", "score")).alias("members"))
    whole = (F.col("players") == SQUAD_SIZE) & (F.size("members") == SQUAD_SIZE)
    for t, quota in QUOTAS.items():
        whole &= F.size(_scores(F.col("members"), t)) == quota
    best = F.when(whole, _best_points(F.col("members")))
    return squads.withColumn("best_points", best).select(
        "entry", "event", "points", "bench_points", "best_points", (F.col("best_points") - F.col("points")).alias("missed"))
