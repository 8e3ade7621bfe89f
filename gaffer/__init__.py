"""gaffer: fantasy-football data jobs on Apache Spark.

The library turns landed JSON payloads from a fantasy-football game (game state,
player summaries, managers' squads, optimisation requests) into typed tables,
builds form features, fits a Lasso points model, and chooses exactly optimal
squads for whole tables of requests.  Every operator takes and returns Spark
DataFrames; jobs take a folder of Parquet tables and return a DataFrame.
"""

__all__ = ["session"]
