"""How strong each club attacks and defends, and the goals to expect in matches to come.

A side's expected goals are the product of a common base, its attack, the
opponent's defence and, at home, the advantage of playing there.  The factors are
fitted to the results by maximum likelihood of a Poisson distribution, held near 1
by a normal prior on their logarithms, so that a club with few matches is not rated
by them alone.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators.history import fixture_results
from gaffer.session import fresh_dir
from gaffer.sources import payloads as P
from gaffer.sources import storage as ST


def newest_schedule(spark: SparkSession, root: str, season: str) -> DataFrame:
    """Each match that any usable summary of the season listed as still to come, as last scheduled."""
    df = P.summaries(spark, root).where(F.col("season") == season)
    items = df.select("fetched_at", F.explode(F.when(F.col("valid"), F.col("p.fixtures"))).alias("x"))
    number = lambda name, kind="bigint": F.col(f"x.{name}").try_cast(kind)
    return items.select("fetched_at", number("id").alias("fixture"), number("event").alias("event"),
                        number("kickoff_time", "timestamp").alias("kickoff_time"), number("team_h").alias("team_h"),
                        number("team_a").alias("team_a")).where("fixture is not null").groupBy("fixture").agg(
        F.max_by(F.struct("event", "kickoff_time"), "fetched_at").alias("s"), F.max("team_h").alias("team_h"),
        F.max("team_a").alias("team_a")).select("fixture", "s.*", "team_h", "team_a")


def fit(games: list[tuple[int, int, bool, int, int]]) -> tuple[float, float, dict[int, float], dict[int, float]] | None:
    """Base, home factor, and attack and defence by club; None if no home or no away side scored.

    ``games`` are totals by pairing: side, opponent, whether the side is at home,
    matches and the side's goals.  Their number depends on the clubs, not the matches.
    """
    if not all(sum(g[4] for g in games if g[2] == home) for home in (True, False)):
        return None
    clubs = {club: i for i, club in enumerate(sorted({c for g in games for c in g[:2]}))}
    n = len(clubs)
    design = np.zeros((len(games), 2 + 2 * n))
    for row, (side, other, home, _, _) in zip(design, games):
        row[[0, 2 + clubs[side], 2 + n + clubs[other]]] = 1
        row[1] = home
    matches, goals = (np.array([g[i] for g in games], dtype=float) for i in (3, 4))
    prior = np.r_[0, 0, np.ones(2 * n)]
    at = np.r_[math.log(goals.sum() / matches.sum()), np.zeros(1 + 2 * n)]
    value = lambda x: goals @ (design @ x) - matches @ np.exp(design @ x) - 0.5 * prior @ x ** 2
    for _ in range(200):  # Newton's method; shorter steps where a full one overshoots
        expected = matches * np.exp(design @ at)
        slope = design.T @ (goals - expected) - prior * at
        step = np.linalg.solve((design * expected[:, None]).T @ design + np.diag(prior), slope)
        while value(at + step) < value(at) - 1e-9 and np.abs(step).max() > 1e-12:
            step /= 2
        at = at + step
        if np.abs(step).max() < 1e-12:
            break
    factor = np.exp(at)
    return factor[0], factor[1], dict(zip(clubs, factor[2:2 + n])), dict(zip(clubs, factor[2 + n:]))


def club_strengths(spark: SparkSession, root: str, out: str | None = None, season: str | None = None) -> DataFrame:
    """Matches, attack and defence of each club in a season; a defence above 1 concedes more than most.

    Also publishes table ``expected_goals``: both sides' expected goals in every
    scheduled match still to come.  A club without a match so far counts as average.
    """
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    schedule = ST.staged(newest_schedule(spark, root, season), "schedule")
    played = fixture_results(spark, root).where(F.col("season") == season).join(schedule.select("fixture", "team_h", "team_a"), "fixture", "left")
    played = ST.staged(played.select("fixture", F.coalesce("home_team", "team_h").alias("home"), F.coalesce("away_team", "team_a").alias("away"),
                                     "team_h_score", "team_a_score"), "results")
    known = played.dropna()
    sides = known.select(F.explode(F.array(
        F.struct(F.col("home").alias("side"), F.col("away").alias("other"), F.lit(True).alias("at_home"), F.col("team_h_score").alias("goals")),
        F.struct(F.col("away").alias("side"), F.col("home").alias("other"), F.lit(False).alias("at_home"), F.col("team_a_score").alias("goals")),
    )).alias("s")).select("s.*")
    totals = sides.groupBy("side", "other", "at_home").agg(F.count("*").alias("matches"), F.sum("goals").alias("goals")).collect()
    found = fit([tuple(r) for r in totals])
    matches: dict[int, int] = {}
    for r in totals:
        matches[r.side] = matches.get(r.side, 0) + r.matches
    base, home, attack, defence = found or (None, None, {}, {})
    rows = [(club, n, *(float(x[club]) if found else None for x in (attack, defence))) for club, n in sorted(matches.items())]
    strengths = spark.createDataFrame(rows, "team bigint, matches bigint, attack double, defence double")

    coming = schedule.where("event is not null").join(played.where("team_h_score is not null").select("fixture"), "fixture", "left_anti")
    of = lambda side: F.broadcast(strengths.select(F.col("team").alias(f"team_{side}"), F.col("attack").alias(f"attack_{side}"),
                                                   F.col("defence").alias(f"defence_{side}")))
    coming = coming.join(of("h"), "team_h", "left").join(of("a"), "team_a", "left").fillna(1.0)
    goals = lambda side, other, factor: (F.lit(factor) * F.col(f"attack_{side}") * F.col(f"defence_{other}")).cast("double")
    ST.overwrite(coming.select(
        "fixture", "event", "kickoff_time", "team_h", "team_a", goals("h", "a", float(base * home) if found else None).alias("expected_h"),
        goals("a", "h", float(base) if found else None).alias("expected_a")), f"{out or fresh_dir(spark, 'warehouse')}/expected_goals")
    return strengths
