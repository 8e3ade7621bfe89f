"""Written intermediate tables: they end a plan's lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaffer.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under the cluster's shared one and read it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
