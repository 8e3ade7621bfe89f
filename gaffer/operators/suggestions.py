"""Players to suggest to managers, learned from which players squads hold together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators.patterns import current_squads
from gaffer.sources import storage as ST

# Relations are learned between so many of the most-owned players, which bounds their matrix to 32 MB.
# A season has about 700 players.
LEARNED = 2000
# Squads that a task scores at once.
CHUNK = 1000


def player_relations(squads: DataFrame, players: list[int], shares: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrix and constants that turn a squad's 0/1 vector into the expected ownership of each player.

    Every player is regressed on all others.  All these regressions follow from one
    inverse of the correlations between players, which Spark sums up in a single
    pass.  The fewer squads there are for each player, the more the regressions
    shrink towards plain ownership.
    """
    held = CountVectorizerModel.from_vocabulary([str(p) for p in players], "names", "held", binary=True)
    vectors = held.transform(squads.select(F.col("ids").cast("array<string>").alias("names")))
    shrinkage = 0.1 + 2 * len(players) / n

    # Inverted in a task, where numpy has one thread: its threads can lock up in a process that has started Spark.
    @F.udf("array<double>", useArrow=False)
    def inverted(matrix):
        found = np.nan_to_num(matrix.toArray())
        np.fill_diagonal(found, 1.0 + shrinkage)
        return np.linalg.inv(found).ravel().tolist()

    inverse = Correlation.corr(vectors, "held").toDF("found").select(inverted("found")).first()[0]
    inverse = np.array(inverse).reshape(len(players), -1)
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0.0)
    spread = np.sqrt(shares * (1 - shares))
    # A player in every squad tells nothing about the others.
    weights *= spread / np.where(spread > 0, spread, np.inf)[:, None]
    return weights, shares - shares @ weights


def suggest_players(squads: DataFrame, number: int = 10, learned: int = LEARNED) -> DataFrame:
    """``(entry, rank, element)``: the ``number`` players outside each squad that suit it best.

    ``squads`` has ``entry`` and ``ids``, its different players.  A player suits a
    squad if squads with similar players hold that one too.  Players beyond the
    ``learned`` most-owned ones are judged by their ownership.  A squad gets fewer
    players only if all squads together hold no more; an empty one gets suggestions too.
    """
    spark = squads.sparkSession
    squads = ST.staged(squads.select("entry", "ids"), "squads")
    n, longest = squads.agg(F.count("*"), F.max(F.size("ids"))).first()
    # However many players there are, no squad needs more than these.
    owners = squads.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n")).orderBy(
        F.desc("n"), "id").limit(learned + number + (longest or 0)).collect()
    players, shares = np.array([r["id"] for r in owners], dtype="int64"), np.array([r["n"] / n for r in owners])
    if n > 1 and len(players):
        relations = player_relations(squads, players[:learned].tolist(), shares[:learned], n)
    else:
        relations = np.zeros((len(players[:learned]),) * 2), shares[:learned]
    model = spark.sparkContext.broadcast((players, shares, *relations))

    @F.pandas_udf("array<bigint>")
    def best(ids: pd.Series) -> pd.Series:
        players, shares, weights, constants = model.value
        by_id = np.argsort(players)
        chosen = []
        for start in range(0, len(ids), CHUNK):
            part = ids.iloc[start:start + CHUNK]
            row = np.repeat(np.arange(len(part)), part.map(len))
            flat = np.concatenate([np.asarray(x, dtype="int64") for x in part])
            at = by_id[np.searchsorted(players, flat, sorter=by_id).clip(max=len(players) - 1)] if len(players) else flat
            known = players[at] == flat if len(players) else flat == flat
            owned = np.zeros((len(part), len(players)), dtype=bool)
            owned[row[known], at[known]] = True
            score = np.tile(shares, (len(part), 1))
            score[:, :len(constants)] = owned[:, :len(constants)] @ weights + constants
            score[owned] = -np.inf
            # Equal scores go to the more popular player, as the columns are in that order.
            order = np.argsort(-score, axis=1, kind="stable")[:, :number]
            chosen += [players[o[np.isfinite(s[o])]] for o, s in zip(order, score)]
        return pd.Series(chosen, index=ids.index, dtype=object)

    return squads.select("entry", F.posexplode(best("ids")).alias("place", "element")).select(
        "entry", (F.col("place") + 1).cast("bigint").alias("rank"), "element")


def transfer_suggestions(spark: SparkSession, root: str, number: int = 10) -> DataFrame:
    """Players that managers with similar squads own and this manager doesn't, best first."""
    return suggest_players(current_squads(spark, root), number)
