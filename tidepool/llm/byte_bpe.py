"""Byte-level BPE: text to token ids by ranked merges, and back.

A text is split into words by a pattern.  Each distinct word starts as single
bytes; the adjacent pair with the lowest rank is merged until no pair has a
rank.  A worker keeps the ids of the distinct words it has seen, so a frequent
word is merged once.  The rank map is the only shared data; its size is that of
the vocabulary file.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table

# The split pattern that the vocabulary was built with; white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED_WORDS = 300_000
SHORT_WORD = 60  # bytes; beyond them a heap finds the next pair sooner than a scan


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte string of a vocabulary file (one base64 string and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the leftmost pair of lowest rank is merged until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT_WORD:
        return merge_long(word, ranks)
    none = len(ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    found = [ranks.get(word[i : i + 2], none) for i in range(len(word) - 1)]
    while found and (lowest := min(found)) < none:
        i = found.index(lowest)
        parts[i] += parts.pop(i + 1)
        del found[i]
        if i < len(found):
            found[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            found[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids for a long word.

    Candidate pairs wait in a heap by (rank, position), so a word of n bytes
    takes n log n steps however long it is.
    """
    size = len(word)
    end = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    get = ranks.get
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        # An entry is out of date once either of its parts has grown or been absorbed.
        if middle < 0 or middle >= size or end[middle] != stop:
            continue
        end[i], end[middle] = stop, -1
        if stop < size:
            before[stop] = i
            if (rank := get(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := get(word[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class _Words(dict):
    """Packed ids of the distinct words seen so far; emptied when it is full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("i", merge(word.encode("utf-8"), self.ranks)).tobytes()
        return ids


def coders(spark: SparkSession, rank_path: str, pattern: str = PATTERN) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``(encode, decode)`` column functions for a vocabulary file.

    ``encode`` turns a string into an array of ids (null and empty: no ids);
    text that looks like a special token is ordinary text.  ``decode`` turns
    the ids back into bytes (null: no bytes).
    """
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))
    state: dict = {}

    def encode(texts: pa.Array) -> pa.Array:
        if "words" not in state:
            state.update(words=_Words(shared.value), split=regex.compile(pattern).findall)
        words, split = state["words"].__getitem__, state["split"]
        packed = [b"".join(map(words, split(text or ""))) for text in texts.to_pylist()]
        offsets = np.zeros(len(packed) + 1, np.int64)
        np.cumsum([len(ids) // 4 for ids in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    def decode(ids: pa.Array) -> pa.Array:
        if "pieces" not in state:
            pieces = {rank: word for word, rank in shared.value.items()}
            state["pieces"] = pa.array(map(pieces.get, range(max(pieces) + 1)), pa.binary())
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0))
        pieces = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), state["pieces"].take(ids.flatten()))
        return pc.binary_join(pieces, b"")

    # Marked non-deterministic so that the ids are computed once, not again for each column made from them.
    return F.arrow_udf(encode, "array<int>").asNondeterministic(), F.arrow_udf(decode, "binary").asNondeterministic()


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the folder that
    ``TOKENIZER_DIR`` names.  A null text counts as empty.  Repeated rows each
    give a row.
    """
    encode, decode = coders(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return digests(table(spark, folder, "documents").select("doc_id", encode("text").alias("ids")), decode)


def digests(encoded: DataFrame, decode: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of rows with ``ids``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
