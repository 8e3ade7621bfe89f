"""Choose the points model's penalty on seasons that it wasn't trained on, and keep the refitted model."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators import features as FE
from gaffer.operators import model as M
from gaffer.plans import backtest as B
from gaffer.session import fresh_dir, ship_package
from gaffer.sources import storage as ST


def season_products(features: DataFrame, encoding: M.Encoding) -> dict[str, np.ndarray]:
    """Sums of products of each season's training rows.

    All fits and errors follow from them, so the rows are read once however many
    penalties are tried.  The driver gets one small matrix a season.
    """
    rows = features.select("season", "event_all", F.lit(True).alias("trains"), B._vector(encoding).alias("vector"))
    # A gameweek belongs to one season.
    seasons = {r.event_all: r.season for r in rows.select("event_all", "season").distinct().collect()}
    weeks = rows.groupBy("event_all").applyInPandas(B._products, "event_all long, place int, value double")
    of = F.create_map(*[F.lit(x) for pair in seasons.items() for x in pair]) if seasons else F.create_map().cast("map<long,string>")
    sums = weeks.groupBy(F.try_element_at(of, F.col("event_all")).alias("season"), "place").agg(F.sum("value").alias("value")).collect()
    size = int(round((max((r.place for r in sums), default=-1) + 1) ** 0.5))
    out = {season: np.zeros(size * size) for season in set(seasons.values())}
    for season, place, value in sums:
        out[season][place] = value
    return {season: x.reshape(size, size) for season, x in out.items()}


def held_out_error(products: dict[str, np.ndarray], penalty: float) -> tuple[int, float]:
    """Rows scored, and their summed squared error, when every season is forecast by a fit on all others."""
    rows, squares = 0, 0.0
    for season, own in products.items():
        others = sum((x for s, x in products.items() if s != season), np.zeros_like(own))
        if others[B.ONE, B.ONE]:
            miss = B.fit_from_products(others, penalty)
            miss[B.POINTS] = -1
            rows, squares = rows + int(own[B.ONE, B.ONE]), squares + float(miss @ own @ miss)
    return rows, squares


def tune_points_model(spark: SparkSession, root: str, out: str | None = None,
                      penalties: Iterable[float] = (0.0005, 0.002, 0.01, 0.05, 0.2)) -> DataFrame:
    """Error of each penalty on held-out seasons, and which was chosen.

    Refits the model on all seasons with the chosen penalty and publishes it as
    table ``points_model``, from which :func:`gaffer.operators.model.load_model`
    reads it.  Without two seasons to compare, nothing is chosen or published.
    """
    ship_package(spark)
    features = ST.staged(FE.train_features(spark, root).where(F.col("rolling_avg_minutes_element_p10") >= FE.MIN_MINUTES), "features")
    products = season_products(features, M.fit_encoding(features))
    found = [(float(p), *held_out_error(products, p)) for p in sorted(set(penalties))]
    scored = [(squares, p) for p, n, squares in found if n]
    best = min(scored)[1] if scored else None
    if best is not None:
        M.save_model(spark, M.fit_points_model(features, best), f"{out or fresh_dir(spark, 'warehouse')}/points_model")
    rows = [(p, n, (squares / n) ** 0.5 if n else None, p == best) for p, n, squares in found]
    return spark.createDataFrame(rows, "penalty double, n_scored bigint, rmse double, chosen boolean")
