"""Remove lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import table_path

# Up to so many line hashes, of 8 bytes each, are sent to every executor; more are joined by shuffling.
BROADCAST_LINES = 2_000_000


def boilerplate_lines(pages: DataFrame, host: str = "host", text: str = "text", ratio: float = 0.05, furniture: float = 0.5,
                      min_pages: int = 5) -> DataFrame:
    """Per host the 64-bit hashes of repeated lines, as ``(host, often, always)``.

    ``often`` holds those on more than ``ratio`` of the host's pages, ``always``
    those on more than ``furniture`` of them.  Either takes ``min_pages`` pages, so
    that a small site's own sentences are safe.  Pages with equal text count once.
    """
    lines = F.transform(F.array_distinct(F.split("text", "\n")), lambda x: F.xxhash64(x))
    rows = pages.select(F.col(f"`{host}`").alias("host"), F.col(f"`{text}`").alias("text")).where("text is not null")
    rows = staged(rows.select("host", F.xxhash64("text").alias("page"), lines.alias("lines")).dropDuplicates(["host", "page"]), "lines")
    totals = rows.groupBy("host").agg(F.count("*").alias("pages"))
    # Counts are summed before they are shuffled, so a line that a third of all pages hold is spread.
    held = rows.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    held = held.where(F.col("n") >= min_pages)
    held = held.join(totals, held["host"].eqNullSafe(totals["host"])).select(held["host"], "line", (F.col("n") / F.col("pages")).alias("share"))
    return held.where(F.col("share") > ratio).groupBy("host").agg(
        F.collect_set("line").alias("often"), F.collect_set(F.when(F.col("share") > furniture, F.col("line"))).alias("always"))


def drop_boilerplate(pages: DataFrame, host: str = "host", text: str = "text", ratio: float = 0.05, furniture: float = 0.5,
                     min_pages: int = 5) -> DataFrame:
    """Drop every host's boilerplate lines from its pages' text; all rows and columns stay.

    Lines on more than ``furniture`` of the pages always go.  Those on more than
    ``ratio`` go where they are less than half of the page.  A page that mostly
    consists of them is one of many near copies of a text, which is no boilerplate.
    Blank lines stay.  A null text stays null, one of boilerplate alone becomes
    empty, and pages with a null host form one site.
    """
    found = staged(boilerplate_lines(pages, host, text, ratio, furniture, min_pages).select(
        F.col("host").alias("__host"), F.col("often").alias("__often"), F.col("always").alias("__always")), "lines")
    size = found.agg(F.sum(F.size("__often") + F.size("__always"))).first()[0] or 0
    if size <= BROADCAST_LINES:
        found = F.broadcast(found)
    value = F.col(f"`{text}`")
    without = lambda lines: F.array_join(F.filter(
        F.split(value, "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains(lines, F.xxhash64(x))), "\n")
    joined = pages.join(found, F.col(f"`{host}`").eqNullSafe(F.col("__host")), "left").withColumn("__rest", without(F.col("__often")))
    cleaned = F.when(F.col("__often").isNull(), value).when(2 * F.length("__rest") > F.length(value), F.col("__rest")).otherwise(
        without(F.col("__always")))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns])


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate(spark.read.parquet(table_path(sf_dir, "documents")), host="source")
