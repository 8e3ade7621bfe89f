"""Distinct managers over any range of days, from small sketches kept for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.session import fresh_dir
from gaffer.sources import payloads as P
from gaffer.sources import storage as ST

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a day.
PRECISION = 14
SCHEMA = "day date, managers binary"


def add_requests(requests: DataFrame, table: str) -> None:
    """Append the sketches of some requests' managers, one for each UTC day, to a table.

    Sketches of a day can be merged, and a manager counts once however often one is
    added.  So requests may come in any batches, late or repeated.
    """
    ST.append(requests.where("submitted_at is not null").groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.hll_sketch_agg("entry", PRECISION).alias("managers")), table)


def active_managers(spark: SparkSession, table: str, ranges: DataFrame) -> DataFrame:
    """``(first_day, last_day, managers)``: about how many managers sent requests in each range of days.

    Reads the stored sketches only.  Both ends count; a range without requests has 0.
    """
    ranges = ranges.select("first_day", "last_day").where("first_day <= last_day").distinct()
    stored = ST.read_batches(spark, table, SCHEMA)
    if stored is None:
        return ranges.withColumn("managers", F.lit(0).cast("bigint"))
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(stored, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("managers").alias("managers"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("managers"), F.lit(0)).cast("bigint").alias("managers"))


def active_managers_any_range(spark: SparkSession, root: str, lengths: tuple[int, ...] = (1, 7, 28), out: str | None = None) -> DataFrame:
    """Distinct managers in the day, week and four weeks up to every day with requests.

    The requests are read once, into daily sketches below ``out``.
    """
    table = f"{out or fresh_dir(spark, 'warehouse')}/active_managers"
    add_requests(P.read_table(spark, root, "optimise_requests"), table)
    days = ST.read_batches(spark, table, SCHEMA).select(F.col("day").alias("last_day")).distinct()
    length = F.explode(F.array(*map(F.lit, lengths)))
    return active_managers(spark, table, days.withColumn("length", length).select(
        F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day"))
