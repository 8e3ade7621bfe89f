"""Byte-pair encoding and decoding of whole texts with a given table of ranks.

A text is cut by a split pattern, and within each match the neighbouring parts
whose joined bytes have the lowest rank are merged until none has a rank.  The
merges of all distinct words of a batch are folded together over one array of
bytes, round by round, so a word costs the same however often it occurs and no
batch needs more than its own words.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.words import distinct_pieces, ragged_take, slices
from gaffer.session import ship_package, table_path

# Contractions, words, numbers, other signs, and white space up to the last one before a word.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text encoded at once; bounds a task's memory whatever the length of texts.
SLICE_BYTES = 4 << 20
_NONE = np.int64(1) << 40


class Ranks:
    """A rank table as arrays: bytes of each id, and which two ids merge into which."""

    def __init__(self, content: bytes) -> None:
        pieces = {}
        for line in content.splitlines():
            if line.strip():
                piece, rank = line.split()
                pieces[base64.b64decode(piece)] = int(rank)
        self.size = max(pieces.values()) + 1
        ordered = [b""] * self.size
        for piece, rank in pieces.items():
            ordered[rank] = piece
        self.byte_ids = np.array([pieces[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for piece, rank in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        keys = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.fromiter(pairs.values(), dtype=np.int64, count=len(pairs))[order]
        self.piece_bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.piece_starts = np.zeros(self.size + 1, dtype=np.int64)
        np.cumsum([len(p) for p in ordered], out=self.piece_starts[1:])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; a value above every rank where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)


@functools.lru_cache(maxsize=2)
def _ranks(content: bytes) -> Ranks:
    return Ranks(content)


def encode_words(words: list[str], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, concatenated, and where each word's ids start.

    Each round merges, in every word, all occurrences of its lowest-ranked pair
    from left to right; words without a ranked pair leave the rounds.
    """
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    parts = ranks.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    rank = np.full(len(parts), _NONE)
    same = word[1:] == word[:-1]
    rank[:-1][same] = ranks.of_pairs(parts[:-1][same], parts[1:][same])
    done_parts, done_words = [], []
    lowest = np.full(len(raw), _NONE)
    while len(parts):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lows = np.minimum.reduceat(rank, starts)
        lowest[word[starts]] = lows
        low = lowest[word]
        live = low < _NONE
        if not live.all():
            done_parts.append(parts[~live])
            done_words.append(word[~live])
            parts, word, rank, low = parts[live], word[live], rank[live], low[live]
            if not len(parts):
                break
        hits = np.flatnonzero(rank == low)
        # Of overlapping pairs (a a a), every second one merges, counted from the left.
        fresh = np.r_[True, np.diff(hits) != 1]
        run = np.arange(len(hits)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
        hits = hits[run % 2 == 0]
        parts[hits] = low[hits]
        keep = np.ones(len(parts), dtype=bool)
        keep[hits + 1] = False
        moved = np.zeros(len(parts), dtype=bool)
        moved[hits] = True
        parts, word, rank, moved = parts[keep], word[keep], rank[keep], moved[keep]
        # A merged part changes the pair it starts and the pair that ends with it.
        stale = moved.copy()
        stale[:-1] |= moved[1:]
        at = np.flatnonzero(stale)
        inner = at[at + 1 < len(parts)]
        inner = inner[word[inner] == word[inner + 1]]
        rank[at] = _NONE
        rank[inner] = ranks.of_pairs(parts[inner], parts[inner + 1])
    parts = np.concatenate([*done_parts, np.zeros(0, np.int64)])
    word = np.concatenate([*done_words, np.zeros(0, np.int64)])
    ends = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum(np.bincount(word, minlength=len(raw)), out=ends[1:])
    return parts[np.argsort(word, kind="stable")].astype(np.uint32), ends


def encode_texts(texts: pa.Array, ranks: Ranks, pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text, concatenated, and where each text's ids start."""
    pieces, codes, text_starts = distinct_pieces(texts)
    matches = [pattern.findall(p) for p in pieces]
    counts = np.fromiter(map(len, matches), dtype=np.int64, count=len(matches))
    piece_starts = np.r_[0, np.cumsum(counts)]
    found = pa.array([m for each in matches for m in each], pa.large_string()).dictionary_encode()
    ids, word_starts = encode_words(found.dictionary.to_pylist(), ranks)
    piece_ids, match_starts = ragged_take(ids, word_starts, found.indices.to_numpy())
    out, starts = ragged_take(piece_ids, match_starts[piece_starts], codes)
    return out, starts[text_starts]


def decode_ids(ids: np.ndarray, ranks: Ranks) -> np.ndarray:
    """The bytes that the ids stand for, joined."""
    return ragged_take(ranks.piece_bytes, ranks.piece_starts, ids)[0]


def rank_table(spark: SparkSession, path: str) -> bytes:
    """Content of a rank file: one base64 piece and its rank per line."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row: the whole text, encoded.

    A null or empty text gives an empty array.  Other columns are kept; one
    already named ``token_ids`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(rank_table(spark, ranks_path))
    docs = docs.drop("token_ids")
    schema = docs.select("*", F.lit(None).cast("array<int>").alias("token_ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, split = _ranks(content.value), regex.compile(pattern)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                ids, starts = encode_texts(part[text], ranks, split)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary) to every row: the joined bytes of its ids; null ids give no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(rank_table(spark, ranks_path))
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit(None).cast("binary").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(content.value)
        for batch in batches:
            lists = [decode_ids(_int_values(x), ranks).tobytes() for x in batch[ids]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)


def _int_values(scalar: pa.ListScalar) -> np.ndarray:
    return np.zeros(0, np.int64) if scalar.values is None else scalar.values.to_numpy(zero_copy_only=False)


def round_trip_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                       with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text, returning its token count and the digests of both forms.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes, which equal the text's own UTF-8 bytes
    when nothing was lost.  One row per input row; a null text counts as empty.
    ``with_ids`` adds the ids themselves as ``token_ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(rank_table(spark, ranks_path))
    kind = docs.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, split = _ranks(content.value), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                ids, starts = encode_texts(part[text], ranks, split)
                decoded, piece_starts = ragged_take(ranks.piece_bytes, ranks.piece_starts, ids)
                at = piece_starts[starts]
                ids = ids.astype("<u4")
                columns = [part[key], pa.array(np.diff(starts)), _sha256(ids, starts), _sha256(decoded, at)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    names = [key, "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    return docs.select(key, text).mapInArrow(digest, schema + ", token_ids array<int>" * with_ids)


def _sha256(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Hexadecimal SHA-256 of each run of values."""
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(starts[:-1], starts[1:])], pa.string())


def document_token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document, with the 50k byte-level ranks."""
    return round_trip_digests(spark.read.parquet(table_path(sf_dir, "documents")), ranks_file(tokenizer_dir))


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The 50k byte-level rank file in a tokenizer folder (default: that of TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
