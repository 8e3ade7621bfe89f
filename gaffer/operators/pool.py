"""Candidate pools: who can be picked, at what price, for how many points.

Expected points come from a prediction table with one row per player and
gameweek (``element, event, predicted_total_points``).  When no model output
is stored, :func:`stand_in_predictions` derives one from the newest summaries:
every played and scheduled match of a player scores the player's mean points
per appearance.  A horizon's score is the sum over its gameweeks divided by
the horizon length, so a blank gameweek adds 0 and a double one adds twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.functions.flags import prob_playing
from gaffer.sources import payloads as P

# A side joined by broadcast must be proven smaller than this many rows.
BROADCAST_ROWS = 200_000


def stand_in_predictions(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """``season, element, event, predicted_total_points`` from the newest usable summaries."""
    newest = P.newest_valid_summaries(spark, root, season)
    played = F.filter("p.history", lambda h: h["minutes"].try_cast("bigint") > 0)
    pts = F.filter(F.transform(played, lambda h: h["total_points"].try_cast("double")), lambda x: x.isNotNull())
    mean = F.when(F.size(pts) > 0,
                  F.aggregate(pts, F.lit(0.0), lambda acc, x: acc + x) / F.size(pts)).otherwise(F.lit(0.0))
    events = F.concat(
        F.transform("p.history", lambda h: h["round"].try_cast("bigint")),
        F.transform("p.fixtures", lambda x: x["event"].try_cast("bigint")))
    return newest.select("season", "element", mean.alias("score"), F.explode(events).alias("event")).where(
        F.col("event").isNotNull()).select("season", "element", "event", F.col("score").alias("predicted_total_points"))


def horizon_sums(predictions: DataFrame, start_event: int, end_event: int) -> DataFrame:
    """Per player, predicted points summed over gameweeks ``start_event..end_event``."""
    in_range = predictions.where(F.col("event").between(start_event, end_event))
    return in_range.groupBy("element").agg(F.sum("predicted_total_points").alias("points_sum"))


def horizon_average(predictions: DataFrame, start_event: int, end_event: int) -> DataFrame:
    """Per player with a prediction in range: the sum divided by the horizon length."""
    n = end_event - start_event + 1
    return horizon_sums(predictions, start_event, end_event).select(
        "element", (F.col("points_sum") / F.lit(float(n))).alias("average_points"))


def pool_from(snap: DataFrame, predictions: DataFrame, start_event: int, end_event: int) -> DataFrame:
    """Join latest snapshots with horizon averages scaled by the chance of playing.

    Players without a prediction in range stay in the pool with 0 points.
    """
    avg = horizon_average(predictions, start_event, end_event)
    return snap.join(avg, "element", "left").select(
        "element", "element_type", F.col("now_cost").alias("value"), "team",
        F.coalesce(F.col("average_points") * prob_playing(F.col("chance_of_playing_next_round")),
                   F.lit(0.0)).alias("average_points"),
        "safe_web_name")


# Gameweeks in a season.
SEASON_EVENTS = 38
POOL_SNAPSHOT_COLUMNS = ["element_type", "now_cost", "team", "safe_web_name", "chance_of_playing_next_round"]


def candidate_pool(spark: SparkSession, root: str, season: str | None = None,
                   start_event: int = 5, end_event: int = 8, predictions: DataFrame | None = None) -> DataFrame:
    """The pool for one horizon from latest snapshots and stored or else stand-in predictions."""
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    snap = P.latest_snapshots(spark, root, season=season, strict=True, columns=POOL_SNAPSHOT_COLUMNS)
    preds = stand_in_predictions(spark, root, season) if predictions is None else predictions
    return pool_from(snap, preds, start_event, end_event)


def rank_pool(pool: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based, best expected points first, ties to the lower id.

    A pool holds one season's players, a set bounded by the game, so the single
    ordering window stays small at any data volume.
    """
    w = Window.orderBy(F.desc("average_points"), "element")
    return pool.withColumn("rank", F.row_number().over(w).cast("bigint"))


def rank_candidates(spark: SparkSession, root: str, season: str | None = None,
                    start_event: int = 5, end_event: int = 8) -> DataFrame:
    """The candidate pool with a rank by expected points, best first."""
    return rank_pool(candidate_pool(spark, root, season, start_event, end_event))


def top_candidates_per_position(spark: SparkSession, root: str, k: int = 10, season: str | None = None,
                                start_event: int = 5, end_event: int = 8) -> DataFrame:
    """The ``k`` best-scoring candidates of each position, ties to the lower id."""
    pool = candidate_pool(spark, root, season, start_event, end_event)
    w = Window.partitionBy("element_type").orderBy(F.desc("average_points"), "element")
    return pool.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k).select(
        "element_type", "rank", "element", "value", "team", "average_points")


def horizon_average_job(spark: SparkSession, root: str, season: str | None = None,
                        start_event: int = 5, end_event: int = 8) -> DataFrame:
    """Stand-in predicted points per player over a gameweek range, divided by its length."""
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    return horizon_average(stand_in_predictions(spark, root, season), start_event, end_event)


def pools_for_horizons(snap: DataFrame, predictions: DataFrame, horizons: DataFrame,
                       keep_empty: bool = False) -> DataFrame:
    """One pool per distinct horizon (``start_event, end_event``), built in one pass.

    Each horizon is expanded to its gameweeks and equi-joined with the
    predictions, so the work is proportional to the rows in range rather than
    to horizons times predictions.  Every (horizon, player) pair is returned,
    which is the pool's definition; the horizon table is deduplicated and its
    size checked before it is broadcast.  With ``keep_empty`` a reversed
    horizon is kept and every player scores 0 in it.
    """
    horizons = horizons.select("start_event", "end_event").distinct()
    if not keep_empty:
        horizons = horizons.where(F.col("start_event") <= F.col("end_event"))
    n_h = horizons.count()
    # Only gameweeks that a season has: a horizon far beyond it must not grow the table.
    first, last = F.greatest("start_event", F.lit(1)), F.least("end_event", F.lit(SEASON_EVENTS))
    expanded = horizons.where(first <= last).select(
        "start_event", "end_event", F.explode(F.sequence(first, last)).alias("event"))
    preds = predictions.select("element", "event", "predicted_total_points")
    joined = preds.join(F.broadcast(expanded) if n_h * 40 <= BROADCAST_ROWS else expanded, "event")
    sums = joined.groupBy("start_event", "end_event", "element").agg(
        F.sum("predicted_total_points").alias("points_sum"))
    players = snap.select("element", "element_type", F.col("now_cost").alias("value"), "team",
                          prob_playing(F.col("chance_of_playing_next_round")).alias("prob"))
    # The pool is by definition every (horizon, player) pair; broadcast the side
    # whose size was just counted.
    if n_h <= BROADCAST_ROWS:
        pairs = players.crossJoin(F.broadcast(horizons))
    else:
        pairs = horizons.crossJoin(players)
    length = (F.col("end_event") - F.col("start_event") + 1).cast("double")
    return pairs.join(sums, ["start_event", "end_event", "element"], "left").select(
        "start_event", "end_event", "element", "element_type", "value", "team",
        F.coalesce(F.col("points_sum") / length * F.col("prob"), F.lit(0.0)).alias("average_points"))


def pools_for_requests(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Pools for every distinct horizon that requests name explicitly."""
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    req = P.read_table(spark, root, "optimise_requests").where(
        F.col("start_event").isNotNull() & F.col("end_event").isNotNull())
    snap = P.latest_snapshots(spark, root, season=season, strict=True, columns=POOL_SNAPSHOT_COLUMNS)
    preds = stand_in_predictions(spark, root, season)
    return pools_for_horizons(snap, preds, req.select("start_event", "end_event"))


# Checking SQL (DuckDB dialect) over the landed tables registered as views;
# tests compare the queries above with it.  Default horizon: gameweeks 5-8.
HORIZON_AVERAGE_SQL = """
WITH parsed AS (
  SELECT season, element, fetched_at,
         from_json(body, '{"history":[{"round":"VARCHAR","minutes":"VARCHAR","total_points":"VARCHAR"}],
                           "fixtures":[{"event":"VARCHAR"}]}') AS p
  FROM summary_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.history') = 'ARRAY' AND json_type(body, '$.fixtures') = 'ARRAY'
),
newest AS (
  SELECT element, arg_max(p, fetched_at) AS p
  FROM parsed WHERE season = (SELECT max(season) FROM summary_payloads)
  GROUP BY element
),
scored AS (
  SELECT element, p,
         coalesce(list_avg(list_transform(list_filter(p.history, lambda h: TRY_CAST(h.minutes AS BIGINT) > 0),
                                          lambda h: TRY_CAST(h.total_points AS DOUBLE))), 0.0) AS score
  FROM newest
),
items AS (
  SELECT element, score,
         unnest(list_concat(list_transform(p.history, lambda h: TRY_CAST(h.round AS BIGINT)),
                            list_transform(p.fixtures, lambda x: TRY_CAST(x.event AS BIGINT)))) AS event
  FROM scored
)
SELECT element, sum(score) / 4.0 AS average_points FROM items WHERE event BETWEEN 5 AND 8 GROUP BY element
"""


def _candidate_pool_sql() -> str:
    from gaffer import schemas as S
    from gaffer.functions.names import safe_name_sql

    decimals = ",".join(f'"{d}":"VARCHAR"' for d in S.ELEMENT_DECIMALS)
    numbers_ok = " AND ".join(f"(e.{d} IS NULL OR TRY_CAST(e.{d} AS DOUBLE) IS NOT NULL)" for d in S.ELEMENT_DECIMALS)
    return f"""
WITH usable AS (
  SELECT fetched_at, any_value(season) AS season, any_value(body) AS body
  FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.events') = 'ARRAY' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY fetched_at
),
parsed AS (
  SELECT fetched_at, season,
         from_json(json_extract(body, '$.elements'),
           '[{{"id":"BIGINT","element_type":"BIGINT","now_cost":"BIGINT","team":"BIGINT","web_name":"VARCHAR",
              "chance_of_playing_next_round":"BIGINT",{decimals}}}]') AS els
  FROM usable
),
strict AS (
  SELECT * FROM parsed
  WHERE coalesce(list_bool_and(list_transform(els, lambda e: {numbers_ok})), true)
    AND season = (SELECT max(season) FROM bootstrap_payloads)
),
snap AS (
  SELECT e.id AS element, arg_max(e, fetched_at) AS e
  FROM (SELECT fetched_at, unnest(els) AS e FROM strict) GROUP BY e.id
),
avg AS ({HORIZON_AVERAGE_SQL.replace("FROM summary_payloads)", "FROM bootstrap_payloads)")})
SELECT snap.element, e.element_type, e.now_cost AS value, e.team,
       coalesce(a.average_points * (coalesce(e.chance_of_playing_next_round, 100) / 100.0), 0.0) AS average_points,
       {safe_name_sql("e.web_name")} AS safe_web_name
FROM snap LEFT JOIN avg a ON a.element = snap.element
"""


CANDIDATE_POOL_SQL = _candidate_pool_sql()

RANK_CANDIDATES_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY average_points DESC, element) AS BIGINT) AS rank
FROM ({CANDIDATE_POOL_SQL})
"""

TOP_CANDIDATES_PER_POSITION_SQL = f"""
SELECT element_type, rank, element, value, team, average_points
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY element_type ORDER BY average_points DESC, element) AS BIGINT) AS rank
      FROM ({CANDIDATE_POOL_SQL}))
WHERE rank <= 10
"""


def _pools_for_requests_sql() -> str:
    from gaffer import schemas as S

    decimals = ",".join(f'"{d}":"VARCHAR"' for d in S.ELEMENT_DECIMALS)
    numbers_ok = " AND ".join(f"(e.{d} IS NULL OR TRY_CAST(e.{d} AS DOUBLE) IS NOT NULL)" for d in S.ELEMENT_DECIMALS)
    items = HORIZON_AVERAGE_SQL.split("SELECT element, sum(score)")[0].replace(
        "FROM summary_payloads)", "FROM bootstrap_payloads)")
    return f"""
{items},
game_state AS (
  SELECT fetched_at, any_value(season) AS season, any_value(body) AS body
  FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.events') = 'ARRAY' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY fetched_at
),
listed AS (
  SELECT fetched_at, season,
         from_json(json_extract(body, '$.elements'),
           '[{{"id":"BIGINT","element_type":"BIGINT","now_cost":"BIGINT","team":"BIGINT",
              "chance_of_playing_next_round":"BIGINT",{decimals}}}]') AS els
  FROM game_state
),
snap AS (
  SELECT e.id AS element, arg_max(e, fetched_at) AS e
  FROM (SELECT fetched_at, unnest(els) AS e FROM listed
        WHERE coalesce(list_bool_and(list_transform(els, lambda e: {numbers_ok})), true)
          AND season = (SELECT max(season) FROM bootstrap_payloads))
  GROUP BY e.id
),
hz AS (
  SELECT DISTINCT start_event, end_event FROM optimise_requests
  WHERE start_event IS NOT NULL AND end_event IS NOT NULL AND start_event <= end_event
),
sums AS (
  SELECT h.start_event, h.end_event, i.element, sum(i.score) AS s
  FROM hz h JOIN items i ON i.event BETWEEN h.start_event AND h.end_event
  GROUP BY h.start_event, h.end_event, i.element
)
SELECT h.start_event, h.end_event, snap.element, e.element_type, e.now_cost AS value, e.team,
       coalesce(sums.s / CAST(h.end_event - h.start_event + 1 AS DOUBLE)
                * (coalesce(e.chance_of_playing_next_round, 100) / 100.0), 0.0) AS average_points
FROM hz AS h CROSS JOIN snap
LEFT JOIN sums ON sums.start_event = h.start_event AND sums.end_event = h.end_event AND sums.element = snap.element
"""


POOLS_FOR_REQUESTS_SQL = _pools_for_requests_sql()
