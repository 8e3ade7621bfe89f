"""Turn raw documents into token ids for training.

The stages drop low-quality documents, remove lines that a source repeats, keep
one document of each group of near-duplicates, bring the sources to their target
shares, and encode what is left.  Each stage's result is written as Parquet and
read again by the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm import boilerplate, mixing, quality, simhash, tokens
from gaffer.llm.staging import staged
from gaffer.session import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.score_documents(docs, model, score="__quality").where("__quality >= 0.3").drop("__quality")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = boilerplate.drop_boilerplate(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def at_target_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, as near the target shares as up to four readings of a source allow.

    A document that is read several times comes several times.
    """
    return mixing.mix(docs, mixing.document_levels(), mixing.WEIGHTS, epoch=None)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number and the digests of ids and decoded text."""
    return tokens.round_trip_digests(docs, tokens.ranks_file(), with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each),
    ("mix", at_target_shares),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
