"""Token ids in ORC files: integer run-length encoding, row indexes and Bloom filters on document ids.

Files hold documents in ascending order of their ids and no document spans two
files, so readers can take stripes in parallel and skip those without the ids
they look for.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaffer.llm.words import distinct_pieces, ragged_take, slices
from gaffer.session import fresh_dir, ship_package, table_path

# Text encoded at once, and distinct words handed to the tokenizer at once.
SLICE_BYTES = 16 << 20
WORDS_AT_ONCE = 16_384
# Short words whose ids a worker keeps between batches, about 100 MB.
KNOWN_WORDS = 400_000
SCHEMA = "doc_id long, part int, start_in_part long, token_ids array<int>"


class Encoder:
    """A tokenizer that remembers the ids of words which it met more than once in a batch."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def words(self, words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, concatenated, and where each word's begin; ``counts`` says how often it occurs."""
        found = [self.known.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)):
                found[i] = array("i", e.ids).tobytes()
        for i in new:
            if counts[i] > 1 and len(words[i]) < 64 and len(self.known) < KNOWN_WORDS:
                self.known[words[i]] = found[i]
        starts = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4, out=starts[1:])
        return np.frombuffer(b"".join(found), dtype=np.int32), starts


@functools.lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return Encoder(tokenizer)


def encode_texts(texts: pa.Array, encoder: Encoder, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text with the end id after them, concatenated, and where each text's begin."""
    pieces, codes, text_starts = distinct_pieces(texts)
    ids, starts = ragged_take(*encoder.words(pieces, np.bincount(codes, minlength=len(pieces))), codes)
    starts = starts[text_starts]
    if end_id is None:
        return ids, starts
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text", files: int | None = None) -> None:
    """Encode whole texts and write them to ``path``, ordered by id.

    ``tokenizer_json`` is a tokenizer's file for the tokenizers library; special
    tokens in a text are ordinary text.  A null text counts as empty; rows
    without an id come first, in a null id's place.  ``files`` defaults to the
    session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if "://" in tokenizer_json:
        content = bytes(spark.read.format("binaryFile").load(tokenizer_json).first()["content"]).decode()
    else:
        with open(tokenizer_json, encoding="utf-8") as f:
            content = f.read()
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                ids, starts = encode_texts(rows["text"], encoder, end_id)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.full(len(rows), part, np.int32)), pa.array(starts[:-1] + done), lists],
                    ["doc_id", "part", "start_in_part", "token_ids"])
                done += int(starts[-1])

    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id").option(
        "orc.create.index", "true").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` of every document."""
    rows = spark.read.schema(SCHEMA).orc(path)
    ends = rows.groupBy("part").agg(F.max(F.col("start_in_part") + F.size("token_ids")).alias("ids"))
    # One row per file: a running total over files, not over documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by their number and the CRC-32 of the ids as little-endian 32-bit integers."""
    ship_package(tokens.sparkSession)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "token_ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to files and return position, length and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(table_path(sf_dir, "documents")), path, tokenizer, end_id)
    return token_checksums(read_token_files(spark, path))
