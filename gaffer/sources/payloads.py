"""Readers for the landed payload tables.

Each landed table holds compact JSON text exactly as fetched.  The readers here
parse it once with a declared schema (``from_json``), tell usable rows from
unusable ones, and type the fields.  They never collect rows: everything stays
a DataFrame so Spark can prune unused payload fields and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer import schemas as S
from gaffer.session import apply_conf, table_path
from gaffer.sources import storage as ST


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table below ``root``.

    Pins the session settings the jobs rely on first: calendar days and
    kickoff hours are UTC whatever the caller's session says.  A folder of
    published tables, such as compacted landing tables, is read as well.
    """
    apply_conf(spark)
    if not ST.exists(spark, table_path(root, name)):
        published = ST.read_version(spark, f"{root.rstrip('/')}/{name}")
        if published is not None:
            return published
    return spark.read.parquet(table_path(root, name))


def typed(text: Column, sql_type: str) -> Column:
    """Convert a text leaf to ``sql_type``; text that does not convert gives NULL."""
    if sql_type == "string":
        return text
    return _try_cast(text, sql_type)


def _try_cast(c: Column, sql_type: str) -> Column:
    return c.try_cast(sql_type)


def converts(text: Column, sql_type: str) -> Column:
    """True when a text leaf is NULL or converts to ``sql_type``."""
    return text.isNull() | _try_cast(text, sql_type).isNotNull()


def is_json(text: Column | str) -> Column:
    """Whether a text is valid JSON of any kind, an object or not."""
    return F.json_object_keys(text).isNotNull() | F.try_parse_json(text).isNotNull()


def resolve_season(df: DataFrame, season: str | None) -> str:
    """The given season, or the latest one present.

    This reads one aggregate value (a single string) to fix a job parameter; it
    does not move table rows to the driver.
    """
    if season:
        return season
    row = df.agg(F.max("season").alias("s")).first()
    return row["s"] if row else None


# ---------------------------------------------------------------- game state

def parse_bootstrap(raw: DataFrame, ddl: str = S.BOOTSTRAP_DDL) -> DataFrame:
    """Landed game-state rows with the body parsed into ``p``.

    Adds ``valid`` (the body is a JSON object whose ``events`` and ``elements``
    are arrays) and ``numbers_ok`` (every element's decimal text converts).
    ``ddl`` may name fewer fields; only decimal fields among them are tested.
    """
    df = raw.withColumn("p", F.from_json("body", ddl))
    valid = F.col("p.events").isNotNull() & F.col("p.elements").isNotNull()
    parsed = {f.name for f in df.schema["p"].dataType["elements"].dataType.elementType}
    decimals = [f for f in S.ELEMENT_DECIMALS if f in parsed]
    numbers_ok = F.forall("p.elements", lambda e: _all([converts(e[f], "double") for f in decimals])) if decimals else F.lit(True)
    return df.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn(
        "numbers_ok", F.coalesce(numbers_ok, F.lit(False)))


def _all(cols):
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def current_event_of(events: Column) -> Column:
    """Id of the last listed gameweek flagged current, else 0."""
    flagged = F.filter(events, lambda e: F.coalesce(_try_cast(e["is_current"], "boolean"), F.lit(False)))
    return F.coalesce(_try_cast(F.try_element_at(flagged, F.lit(-1))["id"], "bigint"), F.lit(0).cast("bigint"))


def next_event_of(events: Column) -> Column:
    """The first listed gameweek flagged next (a struct of text leaves), or NULL."""
    flagged = F.filter(events, lambda e: F.coalesce(_try_cast(e["is_next"], "boolean"), F.lit(False)))
    return F.try_element_at(flagged, F.lit(1))


def valid_bootstrap(spark: SparkSession, root: str, strict: bool = False, events=None, elements=None) -> DataFrame:
    """Distinct usable game-state payloads: ``fetched_at, landed_at, season, p``.

    ``strict`` also requires every decimal text to convert, as snapshot
    ingestion does.  ``events`` and ``elements`` name the fields to parse; with
    either given, no others are read, save those that ``strict`` tests.  Copies
    share ``fetched_at``, so that key removes them; the season beside it lets a
    filter on the season reach the scan.
    """
    ddl = S.BOOTSTRAP_DDL
    if events is not None or elements is not None:
        ddl = S.game_state(events or (), dict.fromkeys([*(elements or ["id"]), *(S.ELEMENT_DECIMALS if strict else ())]))
    df = parse_bootstrap(read_table(spark, root, "bootstrap_payloads"), ddl)
    # Deduplicate first and test afterwards: a filter placed before the
    # aggregate would be pushed into the scan and parse every body again.
    once = df.select("fetched_at", "landed_at", "season", "p", "valid", "numbers_ok").dropDuplicates(["fetched_at", "season"])
    cond = F.col("valid") & F.col("numbers_ok") if strict else F.col("valid")
    return once.where(cond).select("fetched_at", "landed_at", "season", "p")


def snapshot_columns(e: Column, fetched_at: Column, current_event: Column, fields=S.ELEMENT_FIELDS) -> list[Column]:
    """The typed snapshot columns for one exploded element struct ``e``: four and those of ``fields``, 56 in all."""
    from gaffer.functions.names import safe_name

    cols = [
        _try_cast(e["id"], "bigint").alias("element"),
        current_event.alias("current_event"),
        fetched_at.alias("datetime"),
        safe_name(e["web_name"]).alias("safe_web_name"),
    ]
    for f in fields:
        cols.append(_try_cast(e[f], S.ELEMENT_TYPES[f]).alias(f) if S.ELEMENT_TYPES[f] != "string"
                    else e[f].alias(f))
    return cols


def snapshot_rows(payloads: DataFrame, blocked: list[int] | None = None,
                  keep: tuple[str, ...] = ("season",)) -> DataFrame:
    """One typed row per payload and listed player (the snapshots layout).

    ``payloads`` comes from :func:`valid_bootstrap`; ``keep`` names payload
    columns carried alongside the 56 snapshot columns.
    """
    exploded = payloads.select(
        *keep, "fetched_at",
        current_event_of(F.col("p.events")).alias("_cur"),
        F.explode("p.elements").alias("e"))
    out = exploded.select(*keep, *snapshot_columns(F.col("e"), F.col("fetched_at"), F.col("_cur")))
    if blocked:
        out = out.where(~F.col("element").isin(list(blocked)))
    return out


def latest_snapshots(spark: SparkSession, root: str, season: str | None = None,
                     strict: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Per season and player, the row from the newest payload listing the player.

    Players missing from later payloads keep their last row.  ``max_by`` runs
    as a partial aggregate, so no single key's rows are gathered in one place.
    """
    cols = columns or S.SNAPSHOT_COLUMNS
    fields = [f for f in S.ELEMENT_FIELDS if f in cols or f == "web_name"]
    ddl = S.game_state(["id", "is_current"], dict.fromkeys(["id", *fields, *(S.ELEMENT_DECIMALS if strict else ())]))
    raw = read_table(spark, root, "bootstrap_payloads")
    payloads = parse_bootstrap(raw.where(F.col("season") == season) if season else raw, ddl)
    # Copies of a payload never win over each other, so they need not be removed first, and
    # exploding nothing for unusable ones parses each body once.
    usable = F.col("valid") & F.col("numbers_ok") if strict else F.col("valid")
    items = payloads.select("season", "fetched_at", current_event_of(F.col("p.events")).alias("_cur"),
                            F.explode(F.when(usable, F.col("p.elements"))).alias("e"))
    typed_columns = snapshot_columns(F.col("e"), F.col("fetched_at"), F.col("_cur"), fields)
    rows = items.select("season", *typed_columns)
    cols = [c for c in cols if c not in ("element",)]
    agg = rows.groupBy("season", "element").agg(
        F.max_by(F.struct(*cols), F.col("datetime")).alias("s"))
    return agg.select("season", "element", *[F.col("s")[c].alias(c) for c in cols])


# ----------------------------------------------------------- player summaries

def parse_summaries(raw: DataFrame) -> DataFrame:
    """Landed summary rows with the body parsed into ``p`` and usability flags.

    ``valid``: the body parses with ``history`` and ``fixtures`` arrays.
    ``numbers_ok``: every numeric history field is NULL or converts.
    ``checked_ok``: the five fields the history table types are NULL or convert.
    """
    df = raw.withColumn("p", F.from_json("body", S.SUMMARY_DDL))
    valid = F.col("p.history").isNotNull() & F.col("p.fixtures").isNotNull()
    numeric = [f for f, t in S.HISTORY_TYPES.items() if t in ("bigint", "double")]
    numbers_ok = F.forall("p.history", lambda h: _all([converts(h[f], S.HISTORY_TYPES[f]) for f in numeric]))
    checked_ok = F.forall("p.history", lambda h: _all([converts(h[f], S.HISTORY_TYPES[f]) for f in S.HISTORY_CHECKED]))
    return (df.withColumn("valid", F.coalesce(valid, F.lit(False)))
              .withColumn("numbers_ok", F.coalesce(numbers_ok, F.lit(False)))
              .withColumn("checked_ok", F.coalesce(checked_ok, F.lit(False))))


def summaries(spark: SparkSession, root: str) -> DataFrame:
    return parse_summaries(read_table(spark, root, "summary_payloads"))


def newest_per_element(df: DataFrame, cols: list[str], among: str | None = None) -> DataFrame:
    """Per season and element, ``cols`` of the row with the greatest ``fetched_at``.

    With ``among`` (a boolean column) only rows where it holds compete; keys
    with no such row are dropped.  The test is folded into the ordering of a
    single partial ``max_by`` rather than a filter, so each payload is parsed
    once and a hot player's many fetches never pile up in one task.
    Rows sharing (element, fetched_at) are copies, so the choice is unique.
    """
    order = F.col("fetched_at") if among is None else F.struct(F.col(among), F.col("fetched_at"))
    keep = list(cols) + ([among] if among and among not in cols else [])
    agg = df.groupBy("season", "element").agg(F.max_by(F.struct(*keep), order).alias("s"))
    if among is not None:
        agg = agg.where(F.col("s")[among])
    return agg.select("season", "element", *[F.col("s")[c].alias(c) for c in cols])


def history_columns(h: Column) -> list[Column]:
    """Typed history-table columns of one exploded history item (round -> event)."""
    out = []
    for f, t in S.HISTORY_TYPES.items():
        if f == "element":
            continue
        name = "event" if f == "round" else f
        out.append((_try_cast(h[f], t) if t != "string" else h[f]).alias(name))
    return out


HISTORY_TABLE_COLUMNS = ["season", "element"] + [
    ("event" if f == "round" else f) for f in S.HISTORY_TYPES if f != "element"]
FIXTURE_TABLE_COLUMNS = ["season", "element"] + list(S.FIXTURE_TYPES)


def fixture_columns(x: Column) -> list[Column]:
    return [(_try_cast(x[f], t) if t != "string" else x[f]).alias(f) for f, t in S.FIXTURE_TYPES.items()]


def history_rows(newest: DataFrame) -> DataFrame:
    """One typed row per history item of each chosen summary (``season, element, p``)."""
    return newest.select("season", "element", F.explode("p.history").alias("h")).select(
        "season", "element", *history_columns(F.col("h")))


def fixture_rows(newest: DataFrame) -> DataFrame:
    """One typed row per fixtures item of each chosen summary (``season, element, p``)."""
    return newest.select("season", "element", F.explode("p.fixtures").alias("x")).select(
        "season", "element", *fixture_columns(F.col("x")))


def newest_valid_summaries(spark: SparkSession, root: str, season: str | None = None,
                           require: str = "valid") -> DataFrame:
    """Per season and element, the newest summary that passes ``require``.

    ``require`` is ``valid`` (arrays present) or ``numbers_ok`` (arrays
    present and every numeric history field converts).
    """
    df = summaries(spark, root)
    if season:
        df = df.where(F.col("season") == season)
    ok = F.col("valid") if require == "valid" else (F.col("valid") & F.col(require))
    return newest_per_element(df.withColumn("_ok", ok), ["fetched_at", "landed_at", "p"], among="_ok")


def played_history(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    """Typed history rows of every player's newest usable summary, per season."""
    return history_rows(newest_valid_summaries(spark, root, season))


# ------------------------------------------------------------------- squads

def parse_public_picks(raw: DataFrame) -> DataFrame:
    df = raw.withColumn("p", F.from_json("body", S.PUBLIC_PICKS_DDL))
    return df.withColumn("valid", F.coalesce(F.col("p.picks").isNotNull(), F.lit(False)))


def parse_private_picks(raw: DataFrame) -> DataFrame:
    df = raw.withColumn("p", F.from_json("body", S.PRIVATE_PICKS_DDL))
    ok = F.col("p.picks").isNotNull() & F.col("p.transfers").isNotNull()
    return df.withColumn("valid", F.coalesce(ok, F.lit(False)))


def pick_columns(x: Column, fields=("element", "position", "multiplier", "is_captain", "is_vice_captain")) -> list[Column]:
    return [_try_cast(x[f], S.PICK_TYPES[f]).alias(f) for f in fields]


def newest_public_squads(spark: SparkSession, root: str) -> DataFrame:
    """Per entry, the newest public squad payload: ``entry, event, fetched_at, p``."""
    df = parse_public_picks(read_table(spark, root, "public_picks"))
    agg = df.groupBy("entry").agg(F.max_by(F.struct("event", "fetched_at", "p", "valid"),
                                           F.struct("valid", "fetched_at")).alias("s"))
    return agg.where("s.valid").select("entry", "s.event", "s.fetched_at", "s.p")


def public_squads_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per entry and gameweek, the newest public squad payload."""
    df = parse_public_picks(read_table(spark, root, "public_picks"))
    agg = df.groupBy("entry", "event").agg(F.max_by(F.struct("fetched_at", "p", "valid"),
                                                    F.struct("valid", "fetched_at")).alias("s"))
    return agg.where("s.valid").select("entry", "event", "s.fetched_at", "s.p")


def current_public_picks(spark: SparkSession, root: str) -> DataFrame:
    """One row per pick of each entry's newest public squad."""
    sq = newest_public_squads(spark, root)
    return sq.select("entry", "event", F.explode("p.picks").alias("x")).select(
        "entry", "event", *pick_columns(F.col("x")))


def newest_private_squads(spark: SparkSession, root: str) -> DataFrame:
    """Per entry, the newest logged-in squad payload with a picks array and transfers."""
    df = parse_private_picks(read_table(spark, root, "private_picks"))
    agg = df.groupBy("entry").agg(F.max_by(F.struct("fetched_at", "p", "valid"),
                                           F.struct("valid", "fetched_at")).alias("s"))
    return agg.where("s.valid").select("entry", "s.fetched_at", "s.p")


def current_private_picks(spark: SparkSession, root: str) -> DataFrame:
    """One row per pick of each entry's newest logged-in squad, with the bank."""
    sq = newest_private_squads(spark, root)
    return sq.select("entry", _try_cast(F.col("p.transfers.bank"), "bigint").alias("bank"),
                     F.explode("p.picks").alias("x")).select(
        "entry", *pick_columns(F.col("x"), ("element", "position", "purchase_price", "selling_price")), "bank")
