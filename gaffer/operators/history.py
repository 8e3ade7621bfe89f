"""Operators over player summaries: played matches and future fixtures.

A summary lists a player's played matches (``history``) and the club's
remaining matches (``fixtures``).  Players are refetched many times; most jobs
use each player's newest summary, chosen with a partial ``max_by`` so that a
heavily refetched player never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer import schemas as S
from gaffer.functions.flags import EARLY_HOUR, LATE_HOUR, kickoff_flags
from gaffer.sources import payloads as P
from gaffer.sources import storage as ST


def _newest_any(spark: SparkSession, root: str, season: str) -> DataFrame:
    """Per element of ``season``, its newest summary row whatever its state."""
    df = P.summaries(spark, root).where(F.col("season") == season)
    return P.newest_per_element(df, ["fetched_at", "landed_at", "body", "p", "valid", "numbers_ok", "checked_ok"])


def reject_reason(body: str = "body", arrays: tuple[str, ...] = ("history", "fixtures"),
                  number_flag: str | None = "checked_ok"):
    """Why a summary cannot be used, or NULL when it can (first reason wins)."""
    shape = F.lit(True)
    none_present = F.lit(True)
    for a in arrays:
        shape = shape & F.col(f"p.{a}").isNotNull()
        none_present = none_present & F.col(f"p.{a}").isNull()
    parses = P.is_json(F.col(body))
    reason = (F.when(F.col(body).isNull(), "null")
               .when(~parses, "unparsable")
               .when(F.col("p.detail").isNotNull() & none_present, "error_body")
               .when(~shape, "bad_shape"))
    if number_flag:
        reason = reason.when(~F.col(number_flag), "bad_number")
    return reason


def refresh_tables(spark: SparkSession, root: str, season: str | None = None):
    """History rows, fixture rows and rejects of a full refresh of one season.

    For each player of the season only the newest summary counts; if it is
    unusable the player gets no rows (older payloads are not used) and is
    listed in the rejects with the reason.
    """
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    newest = _newest_any(spark, root, season).withColumn("reason", reject_reason())
    # Three tables come from these rows: write them once rather than parse every summary three times.
    newest = ST.staged(newest.withColumn("season", F.lit(season)).select("season", "element", "fetched_at", "p", "reason"), "summaries")
    good = newest.where(F.col("reason").isNull())
    history = P.history_rows(good).select(*P.HISTORY_TABLE_COLUMNS)
    fixtures = P.fixture_rows(good).select(*P.FIXTURE_TABLE_COLUMNS)
    rejects = newest.where(F.col("reason").isNotNull()).select("season", "element", "fetched_at", "reason")
    return history, fixtures, rejects


def scan_fixtures(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Each player's remaining matches from the newest summary, if that summary is usable."""
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    newest = _newest_any(spark, root, season).where("valid").withColumn("season", F.lit(season))
    return P.fixture_rows(newest).select(*P.FIXTURE_TABLE_COLUMNS)


def fixture_results(spark: SparkSession, root: str) -> DataFrame:
    """Final score of every played match, assembled from all players' histories."""
    df = P.summaries(spark, root)
    # Exploding NULL for unusable rows drops them without a separate filter,
    # so each body is parsed once.
    items = df.select("season", F.explode(F.when(F.col("valid"), F.col("p.history"))).alias("h"))
    h = lambda f, t: F.col(f"h.{f}").try_cast(t)
    items = items.select(
        "season", h("fixture", "bigint").alias("fixture"), h("round", "bigint").alias("event"),
        h("kickoff_time", "timestamp").alias("kickoff_time"),
        h("team_h_score", "bigint").alias("team_h_score"), h("team_a_score", "bigint").alias("team_a_score"),
        h("was_home", "boolean").alias("was_home"), h("opponent_team", "bigint").alias("opponent_team"))
    return items.groupBy("season", "fixture").agg(
        F.max("event").alias("event"), F.max("kickoff_time").alias("kickoff_time"),
        F.max(F.when(~F.col("was_home"), F.col("opponent_team"))).alias("home_team"),
        F.max(F.when(F.col("was_home"), F.col("opponent_team"))).alias("away_team"),
        F.max("team_h_score").alias("team_h_score"), F.max("team_a_score").alias("team_a_score"))


def blank_double_gameweeks(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Matches per club and gameweek 1-38 (0 = blank, 2 = double), newest schedule per match."""
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    df = P.summaries(spark, root).where(F.col("season") == season)
    items = df.select("fetched_at", F.explode(F.when(F.col("valid"), F.col("p.fixtures"))).alias("x")).select(
        "fetched_at", F.col("x.id").try_cast("bigint").alias("id"),
        F.col("x.event").try_cast("bigint").alias("event"),
        F.col("x.team_h").try_cast("bigint").alias("team_h"),
        F.col("x.team_a").try_cast("bigint").alias("team_a"))
    kept = items.groupBy("id").agg(
        F.max_by(F.struct("event", "team_h", "team_a"), F.col("fetched_at")).alias("s")).select("id", "s.*")
    sides = kept.select("event", F.explode(F.array("team_h", "team_a")).alias("team"))
    counts = sides.where(F.col("event").isNotNull()).groupBy("team", "event").agg(F.count("*").alias("n_fixtures"))
    clubs = sides.where(F.col("team").isNotNull()).select("team").distinct()
    grid = clubs.select("team", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(38).cast("bigint"))).alias("event"))
    return grid.join(counts, ["team", "event"], "left").select(
        "team", "event", F.coalesce("n_fixtures", F.lit(0)).cast("bigint").alias("n_fixtures"))


def gameweek_points(spark: SparkSession, root: str) -> DataFrame:
    """Points per season, gameweek and player (a double gameweek adds both matches)."""
    hist = P.played_history(spark, root)
    return hist.groupBy("season", "event", "element").agg(F.sum("total_points").alias("points"))


def gameweek_points_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring players of each gameweek, ties to the lower id."""
    pts = gameweek_points(spark, root)
    w = Window.partitionBy("season", "event").orderBy(F.desc("points"), "element")
    return pts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "season", "event", F.col("rank").cast("bigint"), "element", F.col("points").cast("bigint"))


def kickoff_flags_table(spark: SparkSession, root: str, early_hour: int = EARLY_HOUR,
                        late_hour: int = LATE_HOUR) -> DataFrame:
    """Day and time-of-day flags of every played and future kickoff."""
    newest = P.newest_valid_summaries(spark, root)
    played = newest.select("season", "element", F.explode("p.history").alias("h")).select(
        "season", "element", F.col("h.fixture").try_cast("bigint").alias("fixture"), F.lit("played").alias("kind"),
        F.col("h.kickoff_time").try_cast("timestamp").alias("k"))
    future = newest.select("season", "element", F.explode("p.fixtures").alias("x")).select(
        "season", "element", F.col("x.id").try_cast("bigint").alias("fixture"), F.lit("future").alias("kind"),
        F.col("x.kickoff_time").try_cast("timestamp").alias("k"))
    both = played.unionByName(future)
    return both.select("season", "element", "fixture", "kind", *kickoff_flags(F.col("k"), early_hour, late_hour))


def with_rolling_form(hist: DataFrame, stats=S.FORM_STATS, n: int = 10) -> DataFrame:
    """Add the mean of each statistic over the player's previous ``n`` matches.

    Matches are ordered by kickoff time, then fixture id, within a season; the
    current match is excluded and NULLs are ignored.  Partitions are one
    player-season each, whose size is bounded by the season's match count.
    """
    w = Window.partitionBy("season", "element").orderBy("kickoff_time", "fixture").rowsBetween(-n, -1)
    return hist.select("*", *[F.avg(F.col(s).cast("double")).over(w).alias(f"rolling_avg_{s}_element_p10") for s in stats])


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's form before every played match."""
    hist = P.played_history(spark, root)
    return with_rolling_form(hist).select("season", "element", "fixture", *S.FORM_COLUMNS)


def approx_points_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of points per appearance, per season and position."""
    hist = P.played_history(spark, root).where(F.col("minutes") > 0)
    attrs = P.latest_snapshots(spark, root, strict=False, columns=["element_type"])
    rows = hist.join(attrs, ["season", "element"])
    return rows.groupBy("season", "element_type").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("total_points", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("total_points", 0.9, accuracy).cast("bigint").alias("p90"))


def fixture_run_difficulty(spark: SparkSession, root: str, n: int = 5, season: str | None = None) -> DataFrame:
    """Each club's next ``n`` scheduled matches: mean difficulty and opponents, in order.

    A club's matches come from the newest usable summary of any of its players,
    since older ones still list matches played meanwhile.  A match is seen from
    a club's side (``is_home`` tells which side the player is on).
    """
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    newest = P.newest_valid_summaries(spark, root, season)
    fetched = newest.select("season", "element", "fetched_at")
    fx = P.fixture_rows(newest).join(fetched, ["season", "element"])
    side = fx.select(
        F.when(F.col("is_home"), F.col("team_h")).otherwise(F.col("team_a")).alias("team"),
        F.when(F.col("is_home"), F.col("team_a")).otherwise(F.col("team_h")).alias("opponent"),
        "id", "event", "kickoff_time", "difficulty", "fetched_at")
    last = side.groupBy("team").agg(F.max("fetched_at").alias("fetched_at"))
    side = side.join(last, ["team", "fetched_at"]).where(F.col("event").isNotNull()).dropDuplicates(["team", "id"])
    w = Window.partitionBy("team").orderBy("event", "kickoff_time", "id")
    nxt = side.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return nxt.groupBy("team").agg(
        F.count("*").alias("n_fixtures"), F.avg("difficulty").alias("mean_difficulty"),
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "opponent"))), lambda x: x["opponent"]).alias("opponents"))


# Checking SQL (DuckDB dialect) over the landed tables registered as views;
# tests compare the queries above with it.
_SUMMARY_OBJECT_SQL = """json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.history') = 'ARRAY' AND json_type(body, '$.fixtures') = 'ARRAY'"""

SCAN_FIXTURES_SQL = f"""
WITH latest AS (SELECT max(season) AS s FROM summary_payloads),
newest AS (
  SELECT element, arg_max(body, fetched_at) AS body
  FROM summary_payloads, latest WHERE season = latest.s GROUP BY element
),
items AS (
  SELECT element,
         unnest(from_json(json_extract(body, '$.fixtures'),
           '[{{"id":"BIGINT","code":"BIGINT","team_h":"BIGINT","team_h_score":"BIGINT","team_a":"BIGINT",
              "team_a_score":"BIGINT","event":"BIGINT","finished":"BOOLEAN","minutes":"BIGINT",
              "provisional_start_time":"BOOLEAN","kickoff_time":"VARCHAR","event_name":"VARCHAR",
              "is_home":"BOOLEAN","difficulty":"BIGINT"}}]')) AS x
  FROM newest WHERE body IS NOT NULL AND {_SUMMARY_OBJECT_SQL}
)
SELECT (SELECT s FROM latest) AS season, element, x.id, x.code, x.team_h, x.team_h_score, x.team_a,
       x.team_a_score, x.event, x.finished, x.minutes, x.provisional_start_time,
       CAST(x.kickoff_time AS TIMESTAMPTZ) AS kickoff_time, x.event_name, x.is_home, x.difficulty
FROM items
"""

FIXTURE_RESULTS_SQL = f"""
WITH items AS (
  SELECT season,
         unnest(from_json(json_extract(body, '$.history'),
           '[{{"fixture":"BIGINT","round":"BIGINT","kickoff_time":"VARCHAR","team_h_score":"BIGINT",
              "team_a_score":"BIGINT","was_home":"BOOLEAN","opponent_team":"BIGINT"}}]')) AS h
  FROM summary_payloads WHERE {_SUMMARY_OBJECT_SQL}
)
SELECT season, h.fixture AS fixture, max(h.round) AS event, max(CAST(h.kickoff_time AS TIMESTAMPTZ)) AS kickoff_time,
       max(h.opponent_team) FILTER (WHERE NOT h.was_home) AS home_team,
       max(h.opponent_team) FILTER (WHERE h.was_home) AS away_team,
       max(h.team_h_score) AS team_h_score, max(h.team_a_score) AS team_a_score
FROM items GROUP BY season, h.fixture
"""

GAMEWEEK_POINTS_LEADERS_SQL = f"""
WITH newest AS (
  SELECT season, element, arg_max(body, fetched_at) AS body
  FROM summary_payloads WHERE {_SUMMARY_OBJECT_SQL}
  GROUP BY season, element
),
items AS (
  SELECT season, element,
         unnest(from_json(json_extract(body, '$.history'), '[{{"round":"BIGINT","total_points":"BIGINT"}}]')) AS h
  FROM newest
),
pts AS (SELECT season, h.round AS event, element, sum(h.total_points) AS points FROM items GROUP BY ALL)
SELECT season, event,
       CAST(row_number() OVER (PARTITION BY season, event ORDER BY points DESC, element) AS BIGINT) AS rank,
       element, CAST(points AS BIGINT) AS points
FROM pts
QUALIFY rank <= 10
"""

BLANK_DOUBLE_GAMEWEEKS_SQL = f"""
WITH latest AS (SELECT max(season) AS s FROM summary_payloads),
items AS (
  SELECT fetched_at,
         unnest(from_json(json_extract(body, '$.fixtures'),
                          '[{{"id":"BIGINT","event":"BIGINT","team_h":"BIGINT","team_a":"BIGINT"}}]')) AS x
  FROM summary_payloads, latest WHERE season = latest.s AND {_SUMMARY_OBJECT_SQL}
),
kept AS (SELECT x.id AS id, arg_max(x, fetched_at) AS x FROM items GROUP BY x.id),
sides AS (SELECT x.event AS event, unnest([x.team_h, x.team_a]) AS team FROM kept),
clubs AS (SELECT DISTINCT team FROM sides WHERE team IS NOT NULL),
grid AS (SELECT team, CAST(e AS BIGINT) AS event FROM clubs, range(1, 39) AS t(e)),
counts AS (SELECT team, event, count(*) AS n FROM sides WHERE event IS NOT NULL GROUP BY ALL)
SELECT g.team, g.event, CAST(coalesce(c.n, 0) AS BIGINT) AS n_fixtures
FROM grid g LEFT JOIN counts c USING (team, event)
"""

_NEWEST_SUMMARY_SQL = f"""
  SELECT season, element, arg_max(body, fetched_at) AS body
  FROM summary_payloads WHERE {_SUMMARY_OBJECT_SQL}
  GROUP BY season, element
"""

KICKOFF_FLAGS_SQL = f"""
WITH newest AS ({_NEWEST_SUMMARY_SQL}),
played AS (
  SELECT season, element, h.fixture AS fixture, 'played' AS kind, CAST(h.kickoff_time AS TIMESTAMPTZ) AS k
  FROM (SELECT season, element, unnest(from_json(json_extract(body, '$.history'),
                                                 '[{{"fixture":"BIGINT","kickoff_time":"VARCHAR"}}]')) AS h FROM newest)
),
future AS (
  SELECT season, element, x.id AS fixture, 'future' AS kind, CAST(x.kickoff_time AS TIMESTAMPTZ) AS k
  FROM (SELECT season, element, unnest(from_json(json_extract(body, '$.fixtures'),
                                                 '[{{"id":"BIGINT","kickoff_time":"VARCHAR"}}]')) AS x FROM newest)
),
both_kinds AS (SELECT * FROM played UNION ALL SELECT * FROM future)
SELECT season, element, fixture, kind, dayofweek(k) = 0 AS was_sunday, dayofweek(k) BETWEEN 1 AND 5 AS was_weekday,
       hour(k) < 14 AS was_early, hour(k) >= 17 AS was_late
FROM both_kinds
"""

ROLLING_FORM_SQL = f"""
WITH newest AS ({_NEWEST_SUMMARY_SQL}),
items AS (
  SELECT season, element,
         unnest(from_json(json_extract(body, '$.history'),
           '[{{"fixture":"BIGINT","kickoff_time":"VARCHAR","minutes":"VARCHAR","total_points":"VARCHAR",
              "goals_scored":"VARCHAR","assists":"VARCHAR","clean_sheets":"VARCHAR","goals_conceded":"VARCHAR",
              "saves":"VARCHAR","bps":"VARCHAR","ict_index":"VARCHAR"}}]')) AS h
  FROM newest
),
typed AS (
  SELECT season, element, h.fixture AS fixture, CAST(h.kickoff_time AS TIMESTAMPTZ) AS kickoff_time,
         TRY_CAST(h.minutes AS DOUBLE) AS minutes, TRY_CAST(h.total_points AS DOUBLE) AS total_points,
         TRY_CAST(h.goals_scored AS DOUBLE) AS goals_scored, TRY_CAST(h.assists AS DOUBLE) AS assists,
         TRY_CAST(h.clean_sheets AS DOUBLE) AS clean_sheets, TRY_CAST(h.goals_conceded AS DOUBLE) AS goals_conceded,
         TRY_CAST(h.saves AS DOUBLE) AS saves, TRY_CAST(h.bps AS DOUBLE) AS bps,
         TRY_CAST(h.ict_index AS DOUBLE) AS ict_index
  FROM items
)
SELECT season, element, fixture,
       avg(minutes) OVER w AS rolling_avg_minutes_element_p10,
       avg(total_points) OVER w AS rolling_avg_total_points_element_p10,
       avg(goals_scored) OVER w AS rolling_avg_goals_scored_element_p10,
       avg(assists) OVER w AS rolling_avg_assists_element_p10,
       avg(clean_sheets) OVER w AS rolling_avg_clean_sheets_element_p10,
       avg(goals_conceded) OVER w AS rolling_avg_goals_conceded_element_p10,
       avg(saves) OVER w AS rolling_avg_saves_element_p10,
       avg(bps) OVER w AS rolling_avg_bps_element_p10,
       avg(ict_index) OVER w AS rolling_avg_ict_index_element_p10
FROM typed
WINDOW w AS (PARTITION BY season, element ORDER BY kickoff_time, fixture ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""
