"""Encoding, decoding and token files against the public tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gaffer.llm import token_files, tokens


@pytest.fixture(scope="module")
def texts():
    # Made-up odd texts: white space of all kinds, long runs, special strings, nulls.
    rng = random.Random(3)
    signs = "aab ethsnor  \n\t.'!́ß中\x1c\x00😀12 "
    some = ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(150)]
    return [None, "", " ", "a" * 5000, "it's  they'll", "<|endoftext|> end", "one two three. Four", *some, some[0]]


def test_ids_and_bytes_equal_the_library(spark, texts):
    with open(tokens.ranks_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in tokens.round_trip_digests(docs, tokens.ranks_file(), with_ids=True).collect()}
    decoded = tokens.decode_documents(tokens.encode_documents(docs, tokens.ranks_file()), tokens.ranks_file())
    back = {r.doc_id: bytes(r.decoded) for r in decoded.collect()}
    for i, text in enumerate(texts):
        ids, raw = library.encode_ordinary(text or ""), (text or "").encode()
        assert rows[i].token_ids == ids and rows[i].n_tokens == len(ids) and back[i] == raw
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(raw).hexdigest()
    assert tokens.round_trip_digests(docs.limit(0), tokens.ranks_file()).count() == 0


def test_files_hold_ids_in_document_order(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(i * 7 % 1000, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2, files=3)
    got = token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "ids"))).collect()
    start = 0
    for row, (i, text) in zip(sorted(got), sorted((i * 7 % 1000, t or "") for i, t in enumerate(texts))):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(texts)
