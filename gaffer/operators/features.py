"""Feature tables for the points model.

Training rows are every played match of every season; scoring rows are the
current season's scheduled matches.  Both carry the player's position and
club from the season's latest snapshot, the opponent, kickoff flags and the
mean of key statistics over previous matches (``rolling_avg_*_p10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer import schemas as S
from gaffer.functions.flags import kickoff_flags
from gaffer.operators.history import with_rolling_form
from gaffer.sources import payloads as P

OUTCOMES = ["goals_scored", "assists", "clean_sheets", "goals_conceded", "saves", "minutes"]
TRAIN_COLUMNS = (["season", "element", "fixture", "element_all", "event", "event_all", "safe_web_name",
                  "total_points", "element_type", "team", "opponent_team", "was_home", "was_sunday",
                  "was_weekday", "was_early", "was_late"] + S.FORM_COLUMNS + OUTCOMES)
TRAINING_SET_COLUMNS = (["season", "element", "fixture", "total_points"] + S.CATEGORICALS + S.FORM_COLUMNS)
PREDICT_COLUMNS = (["element", "fixture", "event", "safe_web_name", "element_type", "team", "opponent_team",
                    "was_home", "was_sunday", "was_weekday", "was_early", "was_late"] + S.FORM_COLUMNS)
GAMEWEEKS = 38
FIRST_SEASON_YEAR = 2029  # first year of the earliest season numbered by event_all
MIN_MINUTES = 45


def season_attributes(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Per season and player: code, position, club and safe name from the latest snapshot."""
    return P.latest_snapshots(spark, root, season=season, strict=False,
                              columns=["code", "element_type", "team", "safe_web_name"])


def train_features(spark: SparkSession, root: str) -> DataFrame:
    """Every played match of every season with attributes, flags, form and outcomes."""
    hist = with_rolling_form(P.played_history(spark, root))
    attrs = season_attributes(spark, root)
    rows = hist.join(attrs, ["season", "element"])
    first_year = F.substring("season", 1, 4).cast("bigint")
    return rows.select(
        "season", "element", "fixture", F.col("code").alias("element_all"), "event",
        (F.lit(GAMEWEEKS) * (first_year - F.lit(FIRST_SEASON_YEAR)) + F.col("event")).alias("event_all"),
        "safe_web_name", "total_points", "element_type", "team", "opponent_team", "was_home",
        *kickoff_flags(F.col("kickoff_time")), *S.FORM_COLUMNS, *OUTCOMES)


def training_rows(features: DataFrame, min_minutes: float = MIN_MINUTES) -> DataFrame:
    """Rows where the player averaged at least ``min_minutes``; ids and outcomes dropped."""
    return features.where(F.col("rolling_avg_minutes_element_p10") >= min_minutes).select(*TRAINING_SET_COLUMNS)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: matches after averaging 45+ minutes, with ids and outcomes dropped."""
    return training_rows(train_features(spark, root))


def latest_form(hist: DataFrame, stats=S.FORM_STATS, n: int = 10, keys=("season", "element")) -> DataFrame:
    """Per season and player (or other ``keys``), the mean of each statistic over the last ``n`` played matches."""
    w = Window.partitionBy(*keys).orderBy(F.desc("kickoff_time"), F.desc("fixture"))
    last = hist.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return last.groupBy(*keys).agg(
        *[F.avg(F.col(s).cast("double")).alias(f"rolling_avg_{s}_element_p10") for s in stats])


def predict_features(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Every scheduled match of the season with attributes, opponent, flags and latest form."""
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    newest = P.newest_valid_summaries(spark, root, season)
    fixtures = P.fixture_rows(newest).where(F.col("event").isNotNull())
    form = latest_form(P.history_rows(newest))
    attrs = season_attributes(spark, root, season)
    rows = fixtures.join(attrs, ["season", "element"]).join(form, ["season", "element"], "left")
    return rows.select(
        "element", F.col("id").alias("fixture"), "event", "safe_web_name", "element_type", "team",
        F.when(F.col("is_home"), F.col("team_a")).otherwise(F.col("team_h")).alias("opponent_team"),
        F.col("is_home").alias("was_home"), *kickoff_flags(F.col("kickoff_time")), *S.FORM_COLUMNS)


def current_gameweek(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """One row: the current gameweek in the newest usable payload of the season (0 if none)."""
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    payloads = P.valid_bootstrap(spark, root, events=["id", "is_current"]).where(F.col("season") == season)
    newest = payloads.agg(F.max_by(P.current_event_of(F.col("p.events")), F.col("fetched_at")).alias("current"))
    return newest.select(F.coalesce("current", F.lit(0)).cast("bigint").alias("current"))


def future_rows_of(features: DataFrame, current: DataFrame) -> DataFrame:
    """Scoring rows after the current gameweek (``current`` is a one-row table)."""
    return features.join(F.broadcast(current)).where(F.col("event") > F.col("current")).drop("current")


def future_rows(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Scoring rows for gameweeks after the current one."""
    season = P.resolve_season(P.read_table(spark, root, "summary_payloads"), season)
    return future_rows_of(predict_features(spark, root, season), current_gameweek(spark, root, season)).select(
        *PREDICT_COLUMNS)
