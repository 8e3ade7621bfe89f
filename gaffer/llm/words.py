"""Distinct words of a batch of texts, and gathering per-word token ids back into texts.

Byte-level tokenizers never merge across a single space that stands before a
visible character, so a text can be cut there and every distinct piece encoded
once per batch.  The pieces of a text, joined, are the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What Unicode calls white space, and the ASCII separators, which are left uncut to be safe.
_SPACE = r"\s\pZ\x{85}\x0b\x1c-\x1f"
# Characters that no valid text interchange uses; the first one absent from a batch marks the cuts.
_MARKS = [chr(c) for c in range(0xFDD0, 0xFDF0)]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text takes about ``max_bytes`` (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, each text's pieces as positions in them, and where each text's pieces start.

    A null text counts as empty.  The last array has one entry more than there are texts.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not pc.any(pc.match_substring_regex(texts, f" ([{_SPACE}]|$)")).as_py():
        # Every space stands before a visible character: cut at each one and put it back below.
        lists = pc.split_pattern(texts, " ")
        offsets, words = lists.offsets.to_numpy(), lists.values
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        first = pc.take(words, pa.array(offsets[:-1])).dictionary_encode()
        vocabulary = [" " + w for w in coded.dictionary.to_pylist()]
        codes[offsets[:-1]] = first.indices.to_numpy() + len(vocabulary)
        return vocabulary + first.dictionary.to_pylist(), codes, offsets - offsets[0]
    mark = next((m for m in _MARKS if not pc.any(pc.match_substring(texts, m)).as_py()), None)
    if mark is None:
        coded = texts.dictionary_encode()
        return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.arange(len(texts) + 1)
    lists = pc.split_pattern(pc.replace_substring_regex(texts, f" ([^{_SPACE}])", f"{mark} \\1"), mark)
    coded = lists.values.dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0]


def ragged_take(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[starts[r]:starts[r + 1]]`` for each r of ``rows``.

    Returns the values and where each run starts in them (one entry more than rows).
    """
    counts = np.diff(starts)[rows]
    ends = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum(counts, out=ends[1:])
    shift = np.repeat(starts[:-1][rows] - ends[:-1], counts)
    shift += np.arange(ends[-1])
    return values[shift], ends
