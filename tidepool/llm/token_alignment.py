"""Aligning the tokens of two tokenizers by a galloping intersection.

The byte offsets at which tokens end are two ascending lists.  The shorter one
drives a search in the longer: exponential steps from where the entry before it
was found, then a binary search.  Offsets in both lists cut the tokens into
groups, and the difference of two ranks says how many tokens a token overlaps.

How common a pair of overlapping ids is depends on all documents.  Each task
joins the pairs of its texts into units first, so a frequent pair is one row for
each unit, and only these rows are exchanged.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, table
from tidepool.llm.word_arrays import spans
from tidepool.llm.word_tokens import WordIds, byte_level, pieces_model, words_with_blanks

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_CHARS = 1_000_000
UNIT_CHUNKS = 16
SHIFT = 20  # a pair of ids is one number: the first id times 2^20 plus the second

Coders = tuple[tuple[WordIds, list[bytes]], tuple[WordIds, list[bytes]]]
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
CHUNK = (
    "unit long, docs array<struct<key:{key},n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
    "pairs binary, holders binary, links binary, times binary, sizes binary"
)


def gallop(keys: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """The place in ``longer`` of its first entry that is not below each of ``keys``.

    Both ascend, and no key exceeds the last entry.  Each key starts where a key
    before it was found: first few keys far apart, then those halfway between.
    """
    found = np.zeros(len(keys), np.int64)
    last = len(longer) - 1

    def search(at: np.ndarray, low: np.ndarray) -> None:
        own, low = keys[at], low.copy()
        high, going, step = low.copy(), np.arange(len(at)), 1
        while len(going := going[longer[high[going]] < own[going]]):
            low[going] = high[going] + 1
            high[going] = np.minimum(high[going] + step, last)
            step *= 2
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            below = longer[middle] < own[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        found[at] = low

    if len(keys):
        search(np.zeros(1, np.int64), np.zeros(1, np.int64))
    stride = 1 << max(len(keys) - 1, 0).bit_length()
    while stride := stride // 2:
        at = np.arange(stride, len(keys), 2 * stride)
        search(at, found[at - stride])
    return found


def ranks(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each end in ``ends_a``: how many of ``ends_b`` are below it, and whether one equals it."""
    if len(ends_a) <= len(ends_b):
        below = gallop(ends_a, ends_b)
        return below, ends_b[below] == ends_a if len(ends_b) else np.zeros(0, bool)
    place = gallop(ends_b, ends_a)
    equal = np.zeros(len(ends_a), bool)
    equal[place[ends_a[place] == ends_b]] = True
    return np.cumsum(np.bincount(place, minlength=len(ends_a))) - equal, equal


def overlaps(below: np.ndarray, equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places of overlapping tokens, from the ranks of the first list's ends in the second."""
    first = np.concatenate(([0], (below + equal)[:-1])) if len(below) else below
    sizes = below - first + 1
    own = np.repeat(np.arange(len(below)), sizes)
    return own, first[own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Aligns chunks of texts with two tokenizers."""

    def __init__(self, coders: Coders):
        (self.encode_a, a), (self.encode_b, b) = coders
        self.size_a, self.size_b = (np.array([*map(len, pieces), 0], np.int64) for pieces in (a, b))
        # Written ids with what may follow them: another id, the other list, the next group, or nothing.
        self.marks = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(max(len(a), len(b)))])

    def tokens(self, texts: list[str]) -> list[np.ndarray]:
        """Ids and starts for both tokenizers; texts that they don't reproduce have none."""
        words = [words_with_blanks(f" {text}") if text else [] for text in texts]
        (a, starts_a), (b, starts_b) = self.encode_a(words), self.encode_b(words)
        owner_a, owner_b = (np.repeat(np.arange(len(texts)), np.diff(starts)) for starts in (starts_a, starts_b))
        odd = np.zeros(len(texts), bool)
        odd[owner_a[a < 0]] = odd[owner_b[b < 0]] = True
        keep_a, keep_b = ~odd[owner_a], ~odd[owner_b]
        return [a[keep_a], owner_a[keep_a], b[keep_b], owner_b[keep_b]]

    def written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """A digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        size = len(self.marks) // 4
        last_a, last_b = (np.append(group[1:] != group[:-1], True)[: len(group)] for group in (group_a, group_b))
        mark_a, mark_b = a + size * last_a, b + 2 * size * last_b
        ends = np.cumsum(n_b)
        mark_b[ends[n_b > 0] - 1] += size
        # A token follows all tokens of earlier groups in the other list; the second list's also follow those of their own.
        before_a, before_b = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + before_a], marks[np.arange(len(b)) + before_b] = mark_a, mark_b
        texts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_a + n_b))), pa.int32()), self.marks.take(pa.array(marks)))
        return [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in pc.binary_join(texts, "").to_pylist()]

    def __call__(self, keys: list, texts: list[str]) -> dict:
        """One row for a chunk of texts: figures of each, and the pairs of ids that its tokens link."""
        a, owner_a, b, owner_b = self.tokens(texts)
        # Both lists cover the same bytes of the same texts, so one search serves the whole chunk.
        below, equal = ranks(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        group_a = np.cumsum(equal) - equal
        own, other = overlaps(below, equal)
        group_b = np.zeros(len(b), np.int64)
        group_b[other] = group_a[own]
        n_a, n_b, n_groups, n_links = (np.bincount(owner, minlength=len(texts)) for owner in (owner_a, owner_b, owner_a[equal], owner_a[own]))
        digests = self.written(a, b, group_a, group_b, n_a, n_b)
        linked = (owner_a[own] << 2 * SHIFT) + (a[own].astype(np.int64) << SHIFT) + b[other]
        linked.sort()
        new = np.flatnonzero(np.append(True, linked[1:] != linked[:-1])[: len(linked)])
        times = np.diff(np.append(new, len(linked)))
        owner, pairs = linked[new] >> 2 * SHIFT, linked[new] & ((1 << 2 * SHIFT) - 1)
        distinct = np.sort(pairs)
        first = np.flatnonzero(np.append(True, distinct[1:] != distinct[:-1])[: len(distinct)])
        holders, distinct = np.diff(np.append(first, len(distinct))), distinct[first]
        docs = zip(keys, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests)
        return {
            "docs": [dict(zip(["key", *COUNTS, "groups_sha256"], own)) for own in docs],
            "pairs": distinct,
            "holders": holders,
            "links": np.searchsorted(distinct, pairs).astype(np.uint32).tobytes(),
            "times": times.astype(np.uint32).tobytes(),
            "sizes": np.bincount(owner, minlength=len(texts)).astype(np.uint32).tobytes(),
        }


def chunks(docs: DataFrame, coders: Callable[[], Coders]) -> DataFrame:
    """Aligned chunks of the texts in ``docs`` (a key and ``text``), and after those of a unit a row with all of its pairs."""
    kind = CHUNK.format(key=dict(docs.dtypes)[docs.columns[0]])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, unit, held = Aligner(coders()), TaskContext.get().partitionId() << 32, []
        for batch in batches:
            schema = pa.schema(
                [("unit", pa.int64()), ("docs", pa.list_(pa.struct([("key", batch.schema.field(0).type), *[(name, pa.int64()) for name in COUNTS], ("groups_sha256", pa.string())])))]
                + [(name, pa.binary()) for name in ("pairs", "holders", "links", "times", "sizes")]
            )
            keys, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for start, stop in spans(map(len, texts), CHUNK_CHARS):
                row = aligner(keys[start:stop], texts[start:stop])
                held.append((row["pairs"], row["holders"]))
                yield pa.RecordBatch.from_pylist([row | {"unit": unit, "pairs": row["pairs"].tobytes(), "holders": None}], schema)
                if len(held) == UNIT_CHUNKS:
                    yield pa.RecordBatch.from_pylist([{"unit": unit} | together(held)], schema)
                    unit, held = unit + 1, []
        if held:
            yield pa.RecordBatch.from_pylist([{"unit": unit} | together(held)], schema)

    return docs.mapInArrow(align, kind)


def together(held: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    """The distinct pairs of several chunks, and how many texts hold each."""
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in held]), return_inverse=True)
    holders = np.bincount(place, np.concatenate([holders for _, holders in held]), len(pairs))
    return {"pairs": pairs.tobytes(), "holders": holders.astype(np.int64).tobytes()}


def pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of a unit."""
    for batch in batches:
        for unit, pairs, holders in zip(*(column.to_pylist() for column in batch.columns)):
            pairs, holders = np.frombuffer(pairs, np.int64), np.frombuffer(holders, np.int64)
            for start in range(0, len(pairs), 100_000):
                own = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs[own]), unit)), pa.array(pairs[own]), pa.array(holders[own])], ["unit", "pair", "n"])


def weighed(chunk: pa.Table, told: pa.Table) -> pa.Table:
    """The documents of a unit's chunks with ``n_best`` and ``count_sum``."""
    pairs = told["pair"].to_numpy()
    order = np.argsort(pairs)
    pairs, n, best = pairs[order], told["n"].to_numpy()[order], told["best"].to_numpy()[order]
    docs, sums, bests = [], [], []
    for row in range(len(chunk)):
        own = {name: np.frombuffer(chunk[name][row].as_py(), np.int64 if name == "pairs" else np.uint32) for name in ("pairs", "links", "times", "sizes")}
        docs.append(chunk["docs"][row].values)
        place = np.searchsorted(pairs, own["pairs"])[own["links"]]
        for values, out in ((n[place], sums), (best[place].astype(np.int64), bests)):
            total = np.concatenate(([0], np.cumsum(values * own["times"])))
            stops = np.cumsum(own["sizes"].astype(np.int64))
            out.append(total[stops] - total[stops - own["sizes"]])
    docs = pa.chunked_array(docs).combine_chunks() if docs else pa.array([], chunk.schema.field("docs").type.value_type)
    fields = dict(zip(["key", *COUNTS, "groups_sha256"], docs.flatten()))
    none = np.zeros(0, np.int64)
    return pa.table({
        "key": fields["key"], **{name: fields[name] for name in COUNTS},
        "n_best": np.concatenate([none, *bests]), "count_sum": np.concatenate([none, *sums]), "groups_sha256": fields["groups_sha256"],
    })


def aligned(docs: DataFrame, coders: Callable[[], Coders], key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fit together in each text.

    ``coders`` makes both tokenizers in the Python worker.  The result has the
    text's ``key``; the tokens of each (``n_a``, ``n_b``); the groups between
    common ends and a digest of them; the links, which are pairs of overlapping
    tokens; ``count_sum``, the number of texts that hold a link's pair of ids,
    summed over the links; and ``n_best``, the links whose number is the
    highest of their first id.

    Texts that are null or empty, or that a tokenizer doesn't reproduce, have no
    tokens: zeros and an empty digest.  Repeated rows each count as a text.
    """
    found = cut(chunks(docs.select(F.col(key), F.col(text).alias("text")), coders), "aligned")
    units = found.where("holders is not null").select("unit", "pairs", "holders").mapInArrow(pair_rows, "unit long, pair long, n long")
    told = cut(units.withColumn("n", F.sum("n").over(Window.partitionBy("pair"))), "pairs")
    first = F.shiftright("pair", SHIFT)
    # One row for each id of the first vocabulary.
    highest = told.groupBy(first.alias("id")).agg(F.max("n").alias("most"))
    told = told.join(F.broadcast(highest), first == F.col("id")).select("unit", "pair", "n", (F.col("n") == F.col("most")).alias("best"))
    kind = f"key {dict(docs.dtypes)[key]}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    texts = found.where("docs is not null").groupBy("unit").cogroup(told.groupBy("unit"))
    return texts.applyInArrow(weighed, kind).withColumnRenamed("key", key)


CODERS: dict[str, Coders] = {}


def remembered(folder: str) -> Coders:
    """Both tokenizers of a folder; a worker keeps them, with the words they have seen, for its next task."""
    if folder not in CODERS:
        CODERS[folder] = byte_level(os.path.join(folder, BYTE_LEVEL_FILE)), pieces_model(os.path.join(folder, PIECES_FILE))
    return CODERS[folder]


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE against SentencePiece over all documents.

    ``tokenizer_dir`` holds the vocabulary files; it defaults to the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned(table(spark, folder, "documents"), lambda: remembered(tokenizers))
