"""Stored SQL texts run over the landed tables with bound, named parameters.

Parameters are bound by Spark (``:name`` markers), never spliced into the
text, so a value can not change the statement.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gaffer.sources import payloads as P

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
LANDED_TABLES = ("bootstrap_payloads", "summary_payloads", "public_picks", "private_picks", "optimise_requests")


def stored_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def register_landed(spark: SparkSession, root: str, tables=LANDED_TABLES) -> None:
    """Expose the landed tables as temporary views named after them."""
    for t in tables:
        P.read_table(spark, root, t).createOrReplaceTempView(t)


def run_templated(spark: SparkSession, root: str, sql_text: str, params: dict | None = None) -> DataFrame:
    register_landed(spark, root)
    return spark.sql(sql_text, args=params or {})


def templated_query(spark: SparkSession, root: str, name: str = "points_in_gameweek_range",
                    params: dict | None = None) -> DataFrame:
    """Run a stored SQL text (default: points per player in gameweeks 5-8)."""
    params = params or {"start_event": 5, "end_event": 8}
    return run_templated(spark, root, stored_sql(name), params)


def points_in_gameweek_range(spark: SparkSession, root: str, first_event: int = 5, last_event: int = 8) -> DataFrame:
    """Points and appearances of each player and season within an inclusive gameweek range."""
    return templated_query(spark, root, "points_in_gameweek_range", {"start_event": first_event, "end_event": last_event})
