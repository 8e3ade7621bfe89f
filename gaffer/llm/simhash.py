"""Near-duplicate documents by 64-bit SimHash fingerprints and a covering code.

Every fingerprint has an anchor, a codeword of a covering code, within the
code's covering radius.  A fingerprint that differs from it in at most t bits is
within that radius plus t of the same anchor.  So each fingerprint is sent to
every anchor that near, and compared there only with those at home in it.

The code is a pair of binary Golay codes (23 bits, covering radius 3) over the
first 46 bits, which gives 2^24 anchors; the other bits only count in comparisons.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.components import connected_components
from gaffer.llm.staging import staged
from gaffer.session import ship_package, table_path

BLOCK = 23
RADIUS = 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half the XXH64 values of the text's word shingles.

    Words end at ASCII white space and A-Z count as a-z.  Repeated shingles count
    each time; fewer words than a shingle make one of their own; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        some = hashes[part:part + (1 << 16)]
        counts += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` of every row with an id, bits being the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch[1]), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where(
        "doc_id is not null").mapInArrow(of_batches, "doc_id long, bits long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(BLOCK - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@functools.cache
def _patterns(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences of up to RADIUS + extra bits by syndrome: where each one's begin, the bits, the excess."""
    words = np.arange(1 << BLOCK, dtype=np.int64)
    weights = np.bitwise_count(words)
    near = words[weights <= RADIUS + extra]
    excess = np.maximum(np.bitwise_count(near).astype(np.int64) - RADIUS, 0)
    syndromes = _syndrome(near)
    order = np.lexsort((excess, syndromes))
    starts = np.searchsorted(syndromes[order], np.arange((1 << 11) + 1))
    return starts, near[order], excess[order]


def _near_codewords(words: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word all codewords within RADIUS + extra: the word's position, the codeword, the excess."""
    starts, bits, excess = _patterns(extra)
    syndromes = _syndrome(words)
    counts = starts[syndromes + 1] - starts[syndromes]
    rows = np.repeat(np.arange(len(words)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[syndromes], counts)
    return rows, words[rows] ^ bits[at], excess[at]


def anchors(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of each fingerprint within the covering radius plus ``distance``: its position and the anchor.

    The excess over the radius is counted in each half; both together are at most
    ``distance``, as are the bits in which a pair differs.
    """
    mask = (1 << BLOCK) - 1
    rows, first, spent = _near_codewords(bits & mask, distance)
    others, second, more = _near_codewords(bits >> BLOCK & mask, distance)
    starts = np.searchsorted(others, np.arange(len(bits) + 1))
    counts = (starts[1:] - starts[:-1])[rows]
    left = np.repeat(np.arange(len(rows)), counts)
    right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[rows], counts)
    near = spent[left] + more[right] <= distance
    left, right = left[near], right[near]
    return rows[left], first[left] << BLOCK | second[right]


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``(a, b)`` of the distinct fingerprints in column ``bits`` that differ in 1 to ``distance`` bits.

    There are many more anchors than fingerprints, which size estimates don't show:
    the merge join keeps them from being broadcast.
    """

    def sent(reach: int):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    bits = batch["bits"].slice(at, 2048).to_numpy(zero_copy_only=False)
                    rows, anchor = anchors(bits, reach)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(bits[rows])], ["anchor", "bits"])
        return of_batches

    home = prints.select("bits").mapInArrow(sent(0), "anchor long, bits long").withColumnRenamed("bits", "a")
    visits = prints.select("bits").mapInArrow(sent(distance), "anchor long, bits long").withColumnRenamed("bits", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.hint("merge").join(visits, "anchor").where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group, for every row with an id.
    Null and blank texts have fingerprint zero and link like any other.  Equal
    fingerprints are one node, so groups of copies are never expanded into pairs.
    """
    prints = staged(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "nodes")
    pairs = close_fingerprints(nodes, distance)
    # These tables grow with the documents, so none of them is broadcast.
    nodes = nodes.hint("merge")
    links = pairs.join(nodes.select(F.col("bits").alias("a"), F.col("first_id").alias("x")), "a").join(
        nodes.select(F.col("bits").alias("b"), F.col("first_id").alias("y")), "b").select("x", "y")
    groups = connected_components(links, "x", "y").withColumnRenamed("id", "first_id")
    nodes = nodes.join(groups, "first_id", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(nodes.hint("merge"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
