"""Since when, and until when, a player had a price, club and status, and what held when a squad was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.operators.gamestate import season_rows
from gaffer.session import fresh_dir
from gaffer.sources import payloads as P
from gaffer.sources import storage as ST

STATE = ["now_cost", "team", "status"]


def validity_periods(snapshots: DataFrame, columns: list[str] = STATE) -> DataFrame:
    """Unbroken runs of equal ``columns`` in each player's snapshots, as ``element, columns, valid_from, valid_to``.

    A period ends where the player's next one starts; the last has no end.
    Snapshots that don't list a player end nothing.  Null equals null.
    """
    order = Window.partitionBy("element").orderBy("fetched_at")
    state = F.struct(*columns)
    first = F.row_number().over(order) == 1
    starts = snapshots.withColumn("starts", first | ~state.eqNullSafe(F.lag(state).over(order))).where("starts")
    return starts.select("element", *columns, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def as_of(rows: DataFrame, periods: DataFrame, time: str = "fetched_at", key: str = "element") -> DataFrame:
    """Add the period that held at each row's ``time``; its columns are null if the key has none yet.

    A key's periods travel as one array, so every row meets one row of the other
    side, however many periods there are.
    """
    columns = [c for c in periods.columns if c != key]
    held = periods.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("valid_from", *[c for c in columns if c != "valid_from"]))).alias("held"))
    begun = F.filter("held", lambda p: p["valid_from"] <= F.col(time))
    return rows.join(held, key, "left").withColumn("held", F.try_element_at(begun, F.lit(-1))).select(
        *rows.columns, *[F.col("held")[c].alias(c) for c in columns])


def player_validity_periods(spark: SparkSession, root: str, out: str | None = None, season: str | None = None) -> DataFrame:
    """Price, club and status that each squad player had when the squad was fetched.

    Also publishes all players' periods as table ``player_periods``.
    """
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), season)
    snapshots = season_rows(spark, root, True, STATE).where((F.col("season") == season) & F.col("element").isNotNull())
    table = f"{out or fresh_dir(spark, 'warehouse')}/player_periods"
    periods = validity_periods(snapshots)
    ST.overwrite(periods, table)
    periods = ST.read_version(spark, table, schema=periods.schema)
    squads = P.parse_public_picks(P.read_table(spark, root, "public_picks")).select(
        "entry", "event", "fetched_at", F.array_distinct(F.transform("p.picks", lambda x: x["element"].try_cast("bigint"))).alias("ids"))
    picks = squads.dropDuplicates(["entry", "event", "fetched_at"]).select("entry", "event", "fetched_at", F.explode("ids").alias("element"))
    return as_of(picks.where("element is not null"), periods)


# Checking SQL (DuckDB dialect) over the landed tables registered as views.
PLAYER_VALIDITY_PERIODS_SQL = """
WITH usable AS (
  SELECT fetched_at, any_value(body) AS body FROM bootstrap_payloads
  WHERE season = (SELECT max(season) FROM bootstrap_payloads) AND json_valid(body)
    AND json_type(body, '$.events') = 'ARRAY' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY fetched_at
),
listed AS (
  SELECT fetched_at, unnest(from_json(json_extract(body, '$.elements'),
         '[{"id":"BIGINT","now_cost":"BIGINT","team":"BIGINT","status":"VARCHAR"}]')) AS e FROM usable
),
runs AS (
  SELECT e.id AS element, e.now_cost, e.team, e.status, fetched_at,
         row_number() OVER w AS n,
         lag(e.now_cost) OVER w IS DISTINCT FROM e.now_cost OR lag(e.team) OVER w IS DISTINCT FROM e.team
           OR lag(e.status) OVER w IS DISTINCT FROM e.status AS changed
  FROM listed WINDOW w AS (PARTITION BY e.id ORDER BY fetched_at)
),
periods AS (
  SELECT element, now_cost, team, status, fetched_at AS valid_from,
         lead(fetched_at) OVER (PARTITION BY element ORDER BY fetched_at) AS valid_to
  FROM runs WHERE n = 1 OR changed
),
picks AS (
  SELECT DISTINCT entry, event, fetched_at,
         CAST(unnest(json_extract(body, '$.picks[*].element')) AS BIGINT) AS element
  FROM public_picks WHERE json_valid(body) AND json_type(body, '$.picks') = 'ARRAY'
)
SELECT p.entry, p.event, p.fetched_at, p.element, now_cost, team, status, valid_from, valid_to
FROM picks p LEFT JOIN periods q
  ON p.element = q.element AND q.valid_from <= p.fetched_at AND (q.valid_to IS NULL OR p.fetched_at < q.valid_to)
WHERE p.element IS NOT NULL
"""
