"""Sittings: runs of a manager's requests without a long pause, kept current as requests arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.session import fresh_dir
from gaffer.sources import storage as ST
from gaffer.streaming.jobs import landed_stream, run_stream

SESSIONS = "entry bigint, session_start timestamp, session_end timestamp, requests bigint, last_request_id bigint"
BUCKETS = 64


def merged(sessions: DataFrame, pause: timedelta, within: list[str]) -> DataFrame:
    """Join sessions of the same ``within`` columns that are at most ``pause`` apart.

    A single request is a session of no length, so requests and finished sessions
    are joined alike, in any order and any number of steps.
    """
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.unix_micros("session_start") - F.unix_micros(before) <= pause // timedelta(microseconds=1), 0).otherwise(1)
    numbered = sessions.withColumn("apart", apart).withColumn("number", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("requests").alias("requests"),
        F.max_by("last_request_id", F.struct("session_end", "last_request_id")).alias("last_request_id")).drop("number")


def sessions_of(requests: DataFrame, pause: timedelta) -> DataFrame:
    """Sessions of a table of requests.

    Requests are first joined within a day, so a manager who sends a large part of
    all requests doesn't fill one task.
    """
    single = requests.select(
        "entry", F.to_date("submitted_at").alias("day"), F.col("submitted_at").alias("session_start"),
        F.col("submitted_at").alias("session_end"), F.lit(1).cast("bigint").alias("requests"), F.col("request_id").alias("last_request_id"))
    return merged(merged(single, pause, ["entry", "day"]).drop("day"), pause, ["entry"])


def request_sessions(spark: SparkSession, root: str, out: str | None = None, pause: timedelta = timedelta(minutes=30),
                     max_files: int | None = None) -> DataFrame:
    """Each manager's sittings: first and last request, their number, and the request it ended on.

    Requests may arrive in any order.  A late one can lengthen a session or join two
    into one, which then replaces them.  Each micro-batch rewrites only those buckets
    of managers that it touches, from what was stored before it, so a batch that is
    repeated after a stop counts once.  State is one row per session, not per request.
    """
    out = out or fresh_dir(spark, "stream-sessions")
    table = f"{out}/sessions"
    stored = SESSIONS + ", bucket int"

    def handle(batch: DataFrame, number: int) -> None:
        bucket = F.pmod(F.xxhash64("entry"), F.lit(BUCKETS)).cast("int")
        new = sessions_of(batch, pause).withColumn("bucket", bucket)
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        old = ST.read_buckets(spark, table, SESSIONS, before=number).withColumn("bucket", bucket).where(F.col("bucket").isin(touched))
        ST.write_buckets(merged(old.unionByName(new), pause, ["entry", "bucket"]).select(*[c.split()[0] for c in stored.split(", ")]), table, number)

    run_stream(landed_stream(spark, root, "optimise_requests", max_files), handle, f"{out}/_checkpoint")
    return ST.read_buckets(spark, table, SESSIONS)


# Checking SQL (DuckDB dialect) over the landed tables registered as views.
REQUEST_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN submitted_at - lag(submitted_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM optimise_requests WINDOW w AS (PARTITION BY entry ORDER BY submitted_at, request_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY entry ORDER BY submitted_at, request_id ROWS UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT entry, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS requests,
       arg_max(request_id, (submitted_at, request_id)) AS last_request_id
FROM numbered GROUP BY entry, number
"""
