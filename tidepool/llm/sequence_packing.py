"""Packing token ids into sequences of one length by Karmarkar-Karp differencing.

A document's full sequences are cut off first.  The rests of about a thousand
documents are then dealt into near-equal windows: each rest is a partition of its
own, and the two partitions with the largest imbalance are merged, the full
windows of one with the empty ones of the other, until one is left.  If a window
exceeds the capacity, one more is opened.  Each task packs the rows it reads, so
nothing is shuffled; only a task's last windows may be far from full.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table
from tidepool.llm.word_arrays import spans
from tidepool.llm.word_tokens import WordIds, lower_case_words, words_between_spaces

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
TOGETHER = 1024  # rests that are dealt at once
CHUNK_CHARS = 1_000_000
END = 1  # the id after each document


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each size, by multiway differencing."""
    imbalances = [(-int(size), item) for item, size in enumerate(sizes)]
    heapq.heapify(imbalances)
    sums: dict[int, np.ndarray] = {}
    merges: list[tuple[int, int, np.ndarray]] = []

    def taken(part: int) -> np.ndarray:
        """The sums of a partition's windows in ascending order."""
        if part in sums:
            return sums.pop(part)
        alone = np.zeros(windows, np.int64)
        alone[-1] = sizes[part]
        return alone

    while len(imbalances) > 1:
        (_, one), (_, other) = heapq.heappop(imbalances), heapq.heappop(imbalances)
        both = taken(one) + taken(other)[::-1]
        order = np.argsort(both, kind="stable")
        merged = len(sizes) + len(merges)
        merges.append((one, other, order))
        sums[merged] = both[order]
        heapq.heappush(imbalances, (int(both[order[0]] - both[order[-1]]), merged))
    # Undo the merges from the last one to find where each window of a part ended up.
    placed = {part: np.arange(windows) for _, part in imbalances}
    for merged, (one, other, order) in reversed(list(enumerate(merges, len(sizes)))):
        own = placed.pop(merged)
        placed[one] = np.empty_like(own)
        placed[one][order] = own
        placed[other] = placed[one][::-1]
    return np.array([placed[item][-1] for item in range(len(sizes))], np.int64)


def fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size such that none holds more than ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = deal(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


def pieces(rows: Iterable[tuple], capacity: int) -> Iterator[tuple]:
    """``(key, start, ids, tokens, sequence, offset)`` for rows of a key and its packed 32-bit ids.

    Sequences are numbered from 0.  A rest of more than half a sequence is cut
    once more, which lets the windows come out more even.
    """
    sequence, waiting = 0, []

    def dealt() -> Iterator[tuple]:
        nonlocal sequence, waiting
        if waiting:
            sizes = np.array([len(ids) // 4 for _, _, ids, _ in waiting])
            window = fit(sizes, capacity)
            filled = dict.fromkeys(window.tolist(), 0)
            number = {own: sequence + n for n, own in enumerate(filled)}
            for piece, own, size in zip(waiting, window.tolist(), sizes.tolist()):
                yield *piece, number[own], filled[own]
                filled[own] += size
            sequence, waiting = sequence + len(filled), []

    for key, ids in rows:
        tokens = len(ids) // 4
        full = tokens - tokens % capacity
        for start in range(0, full, capacity):
            yield key, start, ids[4 * start : 4 * (start + capacity)], tokens, sequence, 0
            sequence += 1
        cuts = [full, *([full + capacity // 2] if tokens - full > capacity // 2 else []), tokens]
        waiting += [(key, a, ids[4 * a : 4 * b], tokens) for a, b in zip(cuts, cuts[1:]) if a < b]
        if len(waiting) >= TOGETHER:
            yield from dealt()
    yield from dealt()


def packed(docs: DataFrame, coder: Callable[[], WordIds], key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all texts, each with its place in a sequence.

    ``coder`` makes the tokenizer in the Python worker.  A piece has the text's
    ``key``, the ids before it in its text (``start``), its ``ids`` (32-bit,
    little-endian), the text's number of ids (``doc_tokens``), and
    ``sequence_id`` and ``offset``.  The id 1 ends each text; a null or empty
    text is this id alone.  Rows with equal keys stay apart.  An empty table
    gives no pieces.
    """
    kept = docs.select(F.col(key), F.col(text).alias("text"))
    kind = f"{key} {dict(kept.dtypes)[key]}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [key, "start", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.int32(END).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first, types = coder(), TaskContext.get().partitionId() << 40, []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                types[:] = [batch.schema.field(0).type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
                keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for a, b in spans((len(own or "") for own in texts), CHUNK_CHARS):
                    ids, starts = encode([words_between_spaces(own or "") for own in texts[a:b]])
                    for own, start, stop in zip(keys[a:b], starts.tolist(), starts[1:].tolist()):
                        yield own, ids[start:stop].tobytes() + end

        found = pieces(rows(), capacity)
        while some := list(islice(found, TOGETHER)):
            own, start, ids, tokens, sequence, offset = zip(*some)
            columns = own, start, ids, tokens, [first + number for number in sequence], offset
            yield pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(columns, types)], names)

    return kept.mapInArrow(pack, kind)


def document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 ids: one row per piece, with a checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(table(spark, folder, "documents"), lambda: remembered(path)).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


CODERS: dict[str, WordIds] = {}


def remembered(path: str) -> WordIds:
    """The tokenizer of a file; a worker keeps it, with the words it has seen, for its next task."""
    if path not in CODERS:
        CODERS[path] = lower_case_words(path)
    return CODERS[path]
