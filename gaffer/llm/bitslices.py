"""Exact top-k search by inner product over a bit-sliced index.

Vectors are cut into integers.  The index holds, for blocks of vectors, one
bitmap per attribute and binary digit: bit r of it belongs to the block's row r.
A query adds the bitmaps of all attributes, weighted by its own integers, with
the logic of a binary adder, so one machine word adds up 64 rows.  The sum's
bitmaps are then read from the most significant digit down: rows with the bit
set come before those without, until k are chosen.  Rows equal in every digit
are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.llm.staging import staged
from gaffer.session import ship_package, table_path

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
# Whole components are cut to this; with smaller ones every step of a search is exact.
LARGEST = 1 << 61
# Scores beyond a long are given as the nearest one.
LONG = (-(1 << 63), (1 << 63) - 1)


def quantised(vector: Column, scale: int) -> Column:
    """Each component x as ``floor(scale * x)``; null for vectors that are null or hold a null or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(fine, whole)


def _integers(values: bytes, rows: int, width: int) -> np.ndarray:
    """A block's integers, which take four bytes each if they fit and else eight."""
    return np.frombuffer(values, dtype=np.int32 if len(values) == 4 * rows * width else np.int64).reshape(rows, width).astype(np.int64)


def exact_scores(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of rows with a query, whatever their size."""
    largest = lambda x: int(np.abs(x).max(initial=0))
    if largest(values) * largest(query) * max(1, len(query)) < LONG[1]:
        return values @ query
    return np.array([min(max(int(s), LONG[0]), LONG[1]) for s in values.astype(object) @ query.astype(object)], dtype=np.int64)


def _packed(rows: int):
    """Join rows ``(id, vector)`` into blocks of up to ``rows``: ids, number of components and the integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, vectors))
            values = np.zeros((len(vectors), width), dtype=np.int64)
            for row, vector in zip(values, vectors):
                row[:len(vector)] = vector
            if np.abs(values).max() < 1 << 31:
                values = values.astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([width], pa.int32()), pa.array([values.tobytes()])],
                ["ids", "width", "vectors"])

        for batch in batches:
            for i, v in zip(batch["id"].to_pylist(), batch["vector"]):
                ids.append(i)
                vectors.append(v.values.to_numpy())
                if len(ids) == rows:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return pack


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Numbered blocks of vectors, written to the shared folder."""
    parts = max(1, -(-vectors.count() // rows))
    packed = vectors.repartition(parts, "id").mapInArrow(_packed(rows), "ids binary, width int, vectors binary")
    heads = staged(packed.withColumn("key", F.xxhash64("ids")), "blocks")
    # One row per block, not per vector.
    numbers = heads.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias(name))
    return heads.join(numbers, "key").drop("key")


def slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of a block by attribute and digit, of the values above each attribute's least; and those."""
    least = values.min(axis=0)
    raised = (values - least).astype(np.uint64)
    digits = max(1, int(raised.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.uint64)
    padded[:len(values)] = raised
    maps = [np.packbits((padded >> np.uint64(d) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little")
            for d in range(digits)]
    return np.ascontiguousarray(np.stack(maps)).view(np.uint64), least


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two bit-sliced numbers with the same digits along the first axis."""
    out = np.empty((len(a) + 1, *a.shape[1:]), dtype=np.uint64)
    carry = np.zeros(a.shape[1:], dtype=np.uint64)
    for d in range(len(a)):
        either = a[d] ^ b[d]
        np.bitwise_xor(either, carry, out=out[d])
        carry = a[d] & b[d] | either & carry
    out[-1] = carry
    return out


def _total(numbers: np.ndarray) -> np.ndarray:
    """Sum over the second axis: digits x numbers x words to digits x words."""
    while numbers.shape[1] > 1:
        half = numbers.shape[1] // 2
        rest = numbers[:, 2 * half:]
        numbers = _add(numbers[:, :half], numbers[:, half:2 * half])
        if rest.shape[1]:
            zero = np.zeros((len(numbers) - len(rest), *rest.shape[1:]), dtype=np.uint64)
            numbers = np.concatenate([numbers, np.concatenate([rest, zero])], axis=1)
    return numbers[:, 0]


def score_slices(maps: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Bit-sliced inner products with a query, up to a constant of the block.

    Where the query is negative the slices are inverted, which turns a
    subtraction into an addition.  The query's own digits are taken from the
    highest down, doubling the sum so far.
    """
    signed = np.where((query < 0)[None, :, None], ~maps, maps)
    weights = np.abs(query.astype(np.int64))
    total = np.zeros((1, maps.shape[2]), dtype=np.uint64)
    for digit in range(int(weights.max()).bit_length() - 1, -1, -1):
        total = np.concatenate([np.zeros((1, maps.shape[2]), dtype=np.uint64), total])
        chosen = signed[:, weights >> digit & 1 == 1]
        if chosen.shape[1]:
            more = _total(chosen)
            size = max(len(total), len(more))
            widen = lambda x: np.concatenate([x, np.zeros((size - len(x), x.shape[1]), dtype=np.uint64)])
            total = _add(widen(total), widen(more))
            while len(total) > 1 and not total[-1].any():
                total = total[:-1]
    return total


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest sums among a bitmap of candidates; rows are in the order that settles ties."""
    sure, open_ = np.zeros_like(candidates), candidates
    for digits in total[::-1]:
        ahead = open_ & digits
        n = int(np.bitwise_count(sure | ahead).sum())
        if n > k:
            open_ = ahead
        else:
            sure, open_ = sure | ahead, open_ & ~digits
            if n == k:
                break
    chosen = _rows(sure)
    return np.concatenate([chosen, _rows(open_)[:k - len(chosen)]])


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
                values = _integers(row["vectors"], len(ids), row["width"])
                queries = _integers(row["queries"], len(asked), row["query_width"])
                width = min(values.shape[1], queries.shape[1])  # a missing component is 0
                order = np.argsort(ids, kind="stable")
                ids, values, queries = ids[order], values[order, :width], queries[:, :width]
                maps, _ = slices(values)
                everyone = np.zeros(maps.shape[2] * 64, dtype=np.uint8)
                everyone[:len(ids)] = 1
                out = []
                for query_id, query in zip(asked, queries):
                    own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
                    everyone[own] = 0
                    candidates = np.packbits(everyone, bitorder="little").view(np.uint64)
                    everyone[own] = 1
                    rows = top_rows(score_slices(maps, query), candidates, k)
                    out.append((np.full(len(rows), query_id), ids[rows], exact_scores(values[rows], query)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The k rows with the highest integer inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    rank by the smaller id, and fewer than k other rows are all returned.  A row
    is never its own match.  Vectors that are null, empty, or hold a null or non-finite
    component neither ask nor match; components of any size do.  Blocks of queries meet blocks of the index, so
    neither has to fit in one task, and each pair of blocks passes on k rows a query.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), quantised(F.col(f"`{vector}`"), scale).alias("vector"),
                          queries.alias("asks")).where("id is not null and vector is not null and size(vector) > 0")
    index = _blocks(rows.select("id", "vector"), BLOCK_ROWS, "block")
    asked = _blocks(rows.where("asks").select("id", "vector"), QUERY_ROWS, "group").select(
        "group", F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("vectors").alias("queries"))
    blocks, groups = index.count(), asked.count()
    meets = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0))))
    pairs = index.withColumn("group", meets(groups)).join(asked.withColumn("block", meets(blocks)), ["block", "group"])
    best = pairs.select("ids", "width", "vectors", "query_ids", "query_width", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 100 == 0)
