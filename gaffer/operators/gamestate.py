"""Operators over the game-state payloads: snapshots, calendar and changes.

Each payload lists every player and every gameweek.  Snapshot rows (one per
payload and player) are the base of prices, availability and positions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer import schemas as S
from gaffer.functions.names import safe_name
from gaffer.sources import payloads as P


def snapshots(spark: SparkSession, root: str, blocked: list[int] | None = None) -> DataFrame:
    """Typed snapshot rows of every usable payload (the 56-column layout).

    A payload is usable when it parses with both arrays and every decimal text
    converts; copies of a payload count once; ``blocked`` ids are left out.
    """
    payloads = P.valid_bootstrap(spark, root, strict=True)
    return P.snapshot_rows(payloads, blocked=blocked, keep=()).select(*S.SNAPSHOT_COLUMNS)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot of each player per season, kept even if later payloads drop the player."""
    return P.latest_snapshots(spark, root, strict=True).select("season", *S.SNAPSHOT_COLUMNS)


def scan_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per gameweek listed in each usable payload, with its array position."""
    df = P.valid_bootstrap(spark, root, events=["id", "is_current", "is_next", "deadline_time"]).select("fetched_at", F.posexplode("p.events").alias("position", "e"))
    return df.select(
        "fetched_at",
        F.col("e.id").try_cast("bigint").alias("event_id"),
        F.col("position").cast("bigint").alias("position"),
        F.col("e.is_current").try_cast("boolean").alias("is_current"),
        F.col("e.is_next").try_cast("boolean").alias("is_next"),
        F.col("e.deadline_time").try_cast("timestamp").alias("deadline_time"),
    )


def current_event(spark: SparkSession, root: str) -> DataFrame:
    """The gameweek each usable payload saw as current: last flagged current, else 0."""
    return P.valid_bootstrap(spark, root, events=["id", "is_current"]).select(
        "fetched_at", "season", P.current_event_of(F.col("p.events")).alias("current_event"))


def deadline_soon(spark: SparkSession, root: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Whether the next gameweek's deadline is before fetch time plus ``window``.

    A past deadline counts as soon; no gameweek flagged next gives NULL.
    """
    secs = int(window.total_seconds())
    nxt = P.next_event_of(F.col("p.events"))
    df = P.valid_bootstrap(spark, root, events=["id", "is_next", "deadline_time"]).select("fetched_at", nxt.alias("n"))
    deadline = F.col("n.deadline_time").try_cast("timestamp")
    return df.select(
        "fetched_at",
        F.col("n.id").try_cast("bigint").alias("next_event"),
        F.when(F.col("n").isNotNull(),
               deadline < F.col("fetched_at") + F.make_dt_interval(secs=F.lit(secs))).alias("deadline_soon"),
    )


def list_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every player id in each usable payload, to fan out summary refreshes."""
    return P.valid_bootstrap(spark, root, elements=["id"]).select(
        "fetched_at", "season", F.explode("p.elements.id").alias("id")).select(
        "fetched_at", "season", F.col("id").try_cast("bigint").alias("element"))


def safe_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct display name with its search-safe form."""
    names = P.valid_bootstrap(spark, root, elements=["web_name"]).select(F.explode("p.elements.web_name").alias("web_name"))
    return names.where(F.col("web_name").isNotNull()).distinct().select(
        "web_name", safe_name(F.col("web_name")).alias("safe_web_name"))


def season_rows(spark: SparkSession, root: str, strict: bool, fields: list[str]) -> DataFrame:
    """Snapshot rows with only ``fields`` typed, plus season and fetch time."""
    payloads = P.valid_bootstrap(spark, root, strict=strict, elements=["id", *fields])
    ex = payloads.select("season", "fetched_at", F.explode("p.elements").alias("e"))
    cols = [F.col("e.id").try_cast("bigint").alias("element")]
    for f in fields:
        t = S.ELEMENT_TYPES[f]
        cols.append(F.col(f"e.{f}") if t == "string" else F.col(f"e.{f}").try_cast(t).alias(f))
    return ex.select("season", "fetched_at", *cols)


def player_identity_across_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each person's per-season id and name, linked through the stable ``code``."""
    rows = season_rows(spark, root, False, ["code", "web_name"]).where(F.col("code").isNotNull())
    per = rows.groupBy("code", "season").agg(
        F.max_by(F.struct("element", "web_name"), F.col("fetched_at")).alias("s"))
    w = Window.partitionBy("code")
    return per.select("code", "season", "s.element", "s.web_name",
                      F.count("*").over(w).alias("n_seasons"))


def player_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of a player between consecutive snapshots of a season."""
    rows = season_rows(spark, root, True, ["now_cost"])
    w = Window.partitionBy("season", "element").orderBy("fetched_at")
    prev = rows.withColumn("old_cost", F.lag("now_cost").over(w)).withColumn(
        "n", F.row_number().over(w))
    return prev.where((F.col("n") > 1) & ~F.col("now_cost").eqNullSafe(F.col("old_cost"))).select(
        "season", "element", F.col("fetched_at").alias("changed_at"), "old_cost",
        F.col("now_cost").alias("new_cost"), (F.col("now_cost") - F.col("old_cost")).alias("delta"))


def player_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of availability status or news text between consecutive snapshots."""
    rows = season_rows(spark, root, False, ["status", "news", "chance_of_playing_next_round"])
    w = Window.partitionBy("season", "element").orderBy("fetched_at")
    prev = (rows.withColumn("old_status", F.lag("status").over(w))
                .withColumn("old_news", F.lag("news").over(w))
                .withColumn("n", F.row_number().over(w)))
    changed = ~F.col("status").eqNullSafe(F.col("old_status")) | ~F.col("news").eqNullSafe(F.col("old_news"))
    return prev.where((F.col("n") > 1) & changed).select(
        "season", "element", F.col("fetched_at").alias("changed_at"), "old_status",
        F.col("status").alias("new_status"), F.col("news").alias("new_news"),
        F.col("chance_of_playing_next_round").alias("chance"))


def transfer_trends(spark: SparkSession, root: str) -> DataFrame:
    """Net transfers per player and gameweek, from the last payload fetched in each gameweek."""
    payloads = P.valid_bootstrap(spark, root).select(
        "season", "fetched_at", P.current_event_of(F.col("p.events")).alias("event"), "p")
    # Pick the newest payload per (season, gameweek) on a narrow key table,
    # then join back, so no payload body is shuffled to make the choice.
    keys = payloads.groupBy("season", "event").agg(F.max("fetched_at").alias("fetched_at"))
    kept = payloads.join(keys, ["season", "event", "fetched_at"], "left_semi")
    ex = kept.select("season", "event", F.explode("p.elements").alias("e"))
    tin = F.col("e.transfers_in_event").try_cast("bigint")
    tout = F.col("e.transfers_out_event").try_cast("bigint")
    return ex.select(
        "season", "event", F.col("e.id").try_cast("bigint").alias("element"),
        tin.alias("transfers_in_event"), tout.alias("transfers_out_event"), (tin - tout).alias("net"),
        F.col("e.selected_by_percent").try_cast("double").alias("selected_by_percent"))


# Checking SQL (DuckDB dialect) over the landed tables registered as views;
# tests compare the queries above with it.
_USABLE_BOOTSTRAP_SQL = """
  SELECT fetched_at, any_value(season) AS season, any_value(body) AS body
  FROM bootstrap_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.events') = 'ARRAY' AND json_type(body, '$.elements') = 'ARRAY'
  GROUP BY fetched_at
"""

CURRENT_EVENT_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
parsed AS (
  SELECT fetched_at, season,
         from_json(json_extract(body, '$.events'), '[{{"id":"BIGINT","is_current":"BOOLEAN"}}]') AS events
  FROM usable
)
SELECT fetched_at, season,
       coalesce((list_filter(events, lambda e: coalesce(e.is_current, false)))[-1].id, 0) AS current_event
FROM parsed
"""

SCAN_CALENDAR_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
parsed AS (
  SELECT fetched_at,
         from_json(json_extract(body, '$.events'),
                   '[{{"id":"BIGINT","is_current":"BOOLEAN","is_next":"BOOLEAN","deadline_time":"VARCHAR"}}]') AS events
  FROM usable
),
items AS (
  SELECT fetched_at, unnest(events) AS e, generate_subscripts(events, 1) AS pos FROM parsed
)
SELECT fetched_at, e.id AS event_id, CAST(pos - 1 AS BIGINT) AS position, e.is_current, e.is_next,
       CAST(e.deadline_time AS TIMESTAMPTZ) AS deadline_time
FROM items
"""

LIST_PLAYER_IDS_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
parsed AS (
  SELECT fetched_at, season, from_json(json_extract(body, '$.elements'), '[{{"id":"BIGINT"}}]') AS elements
  FROM usable
)
SELECT fetched_at, season, e.id AS element FROM (SELECT fetched_at, season, unnest(elements) AS e FROM parsed)
"""

DEADLINE_SOON_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
parsed AS (
  SELECT fetched_at,
         from_json(json_extract(body, '$.events'), '[{{"id":"BIGINT","is_next":"BOOLEAN","deadline_time":"VARCHAR"}}]') AS events
  FROM usable
),
nxt AS (SELECT fetched_at, (list_filter(events, lambda e: coalesce(e.is_next, false)))[1] AS nx FROM parsed)
SELECT fetched_at, nx.id AS next_event,
       CASE WHEN nx IS NULL THEN NULL
            ELSE CAST(nx.deadline_time AS TIMESTAMPTZ) < fetched_at + INTERVAL 24 HOURS END AS deadline_soon
FROM nxt
"""

TRANSFER_TRENDS_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
cur AS (
  SELECT fetched_at, season, body,
         coalesce((list_filter(from_json(json_extract(body, '$.events'), '[{{"id":"BIGINT","is_current":"BOOLEAN"}}]'),
                               lambda e: coalesce(e.is_current, false)))[-1].id, 0) AS event
  FROM usable
),
kept AS (SELECT season, event, arg_max(body, fetched_at) AS body FROM cur GROUP BY season, event),
items AS (
  SELECT season, event,
         unnest(from_json(json_extract(body, '$.elements'),
           '[{{"id":"BIGINT","transfers_in_event":"BIGINT","transfers_out_event":"BIGINT","selected_by_percent":"VARCHAR"}}]')) AS e
  FROM kept
)
SELECT season, event, e.id AS element, e.transfers_in_event, e.transfers_out_event,
       e.transfers_in_event - e.transfers_out_event AS net, TRY_CAST(e.selected_by_percent AS DOUBLE) AS selected_by_percent
FROM items
"""

PLAYER_IDENTITY_ACROSS_SEASONS_SQL = f"""
WITH usable AS ({_USABLE_BOOTSTRAP_SQL}),
items AS (
  SELECT season, fetched_at,
         unnest(from_json(json_extract(body, '$.elements'), '[{{"id":"BIGINT","code":"BIGINT","web_name":"VARCHAR"}}]')) AS e
  FROM usable
),
per AS (
  SELECT e.code AS code, season, arg_max(e.id, fetched_at) AS element, arg_max(e.web_name, fetched_at) AS web_name
  FROM items WHERE e.code IS NOT NULL GROUP BY e.code, season
)
SELECT code, season, element, web_name, count(*) OVER (PARTITION BY code) AS n_seasons FROM per
"""


def _element_rows_sql(fields: dict, strict: bool) -> str:
    """Rows (season, fetched_at, element fields) of usable payloads, optionally with numeric decimals only."""
    spec = ",".join(f'"{k}":"{v}"' for k, v in {"id": "BIGINT", **fields,
                                                  **({d: "VARCHAR" for d in S.ELEMENT_DECIMALS} if strict else {})}.items())
    check = " AND ".join(f"(e.{d} IS NULL OR TRY_CAST(e.{d} AS DOUBLE) IS NOT NULL)" for d in S.ELEMENT_DECIMALS)
    cond = f"coalesce(list_bool_and(list_transform(els, lambda e: {check})), true)" if strict else "true"
    return f"""
  SELECT season, fetched_at, e.*
  FROM (SELECT season, fetched_at, unnest(els) AS e
        FROM (SELECT season, fetched_at, from_json(json_extract(body, '$.elements'), '[{{{spec}}}]') AS els
              FROM ({_USABLE_BOOTSTRAP_SQL}))
        WHERE {cond})
"""


def _safe_name_sql_of(col: str) -> str:
    from gaffer.functions.names import safe_name_sql
    return safe_name_sql(col)


SAFE_NAME_SQL = f"""
SELECT web_name, {_safe_name_sql_of("web_name")} AS safe_web_name
FROM (SELECT DISTINCT web_name FROM ({_element_rows_sql({"web_name": "VARCHAR"}, False)}) WHERE web_name IS NOT NULL)
"""

PLAYER_PRICE_CHANGES_SQL = f"""
WITH items AS ({_element_rows_sql({"now_cost": "BIGINT"}, True)}),
lagged AS (
  SELECT season, id AS element, fetched_at, now_cost,
         lag(now_cost) OVER w AS old_cost, row_number() OVER w AS n
  FROM items WINDOW w AS (PARTITION BY season, id ORDER BY fetched_at)
)
SELECT season, element, fetched_at AS changed_at, old_cost, now_cost AS new_cost, now_cost - old_cost AS delta
FROM lagged WHERE n > 1 AND now_cost IS DISTINCT FROM old_cost
"""

PLAYER_STATUS_CHANGES_SQL = f"""
WITH items AS ({_element_rows_sql({"status": "VARCHAR", "news": "VARCHAR", "chance_of_playing_next_round": "BIGINT"}, False)}),
lagged AS (
  SELECT season, id AS element, fetched_at, status, news, chance_of_playing_next_round,
         lag(status) OVER w AS old_status, lag(news) OVER w AS old_news, row_number() OVER w AS n
  FROM items WINDOW w AS (PARTITION BY season, id ORDER BY fetched_at)
)
SELECT season, element, fetched_at AS changed_at, old_status, status AS new_status, news AS new_news,
       chance_of_playing_next_round AS chance
FROM lagged
WHERE n > 1 AND (status IS DISTINCT FROM old_status OR news IS DISTINCT FROM old_news)
"""
