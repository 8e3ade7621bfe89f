"""Compare players' season totals, as the game reports them, with the sum of their matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.sources import payloads as P

STATISTICS = ["minutes", "total_points", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals", "penalties_saved",
              "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps"]


def reconcile_player_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reported and summed season totals of every player and statistic, and their difference.

    Matches are those of the newest usable summary.  They are compared with the
    newest usable snapshot fetched no later, among those taken when the current
    gameweek was finished, so that both cover the same gameweeks.  A missing match
    shows as a positive difference, a doubled one as a negative.
    """
    summaries = P.newest_valid_summaries(spark, root).select("season", "element", F.col("fetched_at").alias("read_at"), F.transform(
        "p.history", lambda h: F.struct(h["round"].try_cast("bigint").alias("event"), *[h[s].try_cast("bigint").alias(s) for s in STATISTICS])
    ).alias("matches"))
    payloads = P.valid_bootstrap(spark, root, strict=True, events=["id", "is_current", "finished"], elements=["id", *STATISTICS])
    flagged = F.filter("p.events", lambda e: F.coalesce(e["is_current"].try_cast("boolean"), F.lit(False)))
    current = F.try_element_at(flagged, F.lit(-1))
    listed = payloads.select("season", "fetched_at", current["id"].try_cast("bigint").alias("event"), F.explode(
        F.when(current["finished"].try_cast("boolean"), F.col("p.elements"))).alias("e"))
    listed = listed.select("season", F.col("e.id").try_cast("bigint").alias("element"), "fetched_at", "event",
                           *[F.col(f"e.{s}").try_cast("bigint").alias(s) for s in STATISTICS])
    # The times are narrow; every player's matches join once the snapshot is chosen.
    chosen = listed.join(summaries.select("season", "element", "read_at"), ["season", "element"]).where("fetched_at <= read_at")
    chosen = chosen.groupBy("season", "element").agg(F.max_by(F.struct("event", *STATISTICS), "fetched_at").alias("s"))
    both = chosen.join(summaries, ["season", "element"])
    counted = F.filter("matches", lambda m: m["event"] <= F.col("s.event"))
    total = lambda s: F.aggregate(counted, F.lit(0).cast("bigint"), lambda a, m: a + F.coalesce(m[s], F.lit(0).cast("bigint")))
    rows = both.select("season", "element", F.col("s.event").alias("event"), F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(f"s.{s}").alias("reported"), total(s).alias("summed")) for s in STATISTICS])).alias("x"))
    return rows.select("season", "element", "x.statistic", "event", "x.reported", "x.summed", (F.col("x.reported") - F.col("x.summed")).alias("difference"))
