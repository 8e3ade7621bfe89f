"""Streams over URIs and restarts, compaction, keyed replacement, squad values and long horizons."""

import json

import pyarrow.parquet as pq
import pytest

from gaffer.operators import pool


def rows(df):
    return sorted(map(repr, df.collect()))


def test_absurd_horizon_is_clipped(spark):
    players = spark.createDataFrame([(1, 1, 50, 1, None)], "element long, element_type int, now_cost long, team int, chance_of_playing_next_round int")
    predicted = spark.createDataFrame([(1, 5, 6.0)], "element long, event long, predicted_total_points double")
    horizons = spark.createDataFrame([(5, 10**15)], "start_event long, end_event long")
    assert pool.pools_for_horizons(players, predicted, horizons).count() == 1
