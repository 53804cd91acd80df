"""Scoring texts with a weighted backoff automaton of word n-grams.

The model's n-grams are states.  A state has an arc for each word that followed
it in training, and a failure arc with a weight to the state without its first
word.  A text is scored in one pass from left to right that carries the state.

The counts of all n-grams never meet in one place.  Documents are dealt into
blocks; a block asks for the n-grams that it holds, as packed sorted hashes, and
gets their counts over the whole training set back.  From these it builds the
part of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table
from tidepool.llm.word_arrays import FACTOR, mixed, word_hashes

BLOCK_BYTES = 8_000_000
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
ASKED = "block long, part long, n int, keys binary, counts binary"
TOLD = "block long, n int, part long, counts binary, tokens long, words long"


def grams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the 1- to ``order``-grams that end at each token, and where each text starts.

    A text's tokens are the mark END, its words and END; the first is only
    context.  Where an n-gram would reach into the text before, its key is 0.
    """
    words, starts = word_hashes(texts)
    begins = starts + 2 * np.arange(len(starts))
    tokens = np.full(begins[-1], END)
    tokens[np.arange(len(words)) + 1 + 2 * np.repeat(np.arange(len(texts)), np.diff(starts))] = words
    place = np.arange(len(tokens)) - np.repeat(begins[:-1], np.diff(begins))
    keys = [tokens]
    for n in range(1, order):
        longer = np.zeros_like(tokens)
        longer[1:] = mixed(keys[-1][:-1] * FACTOR + tokens[1:])
        keys.append(np.where(place >= n, longer, np.uint64(0)))
    return keys, begins


def ask(rows: pa.Table, order: int, parts: int) -> pa.Table:
    """The distinct n-grams of a block with their counts in its training texts, packed by part."""
    keys, begins = grams(rows["text"].to_pylist(), order)
    learn = np.repeat(rows["learn"].to_numpy().astype(bool), np.diff(begins))
    learn[begins[:-1]] = False
    block, out = rows["block"][0].as_py(), []
    for n, column in enumerate(keys, 1):
        distinct, place = np.unique(column, return_inverse=True)
        counts = np.bincount(place[learn], minlength=len(distinct)).astype(np.uint32)
        cuts = np.searchsorted(distinct, part_starts(parts)).tolist() + [len(distinct)]
        out += [(block, part, n, distinct[a:b].tobytes(), counts[a:b].tobytes()) for part, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return pa.table([list(column) for column in zip(*out)], pa.schema([("block", pa.int64()), ("part", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))


def part_starts(parts: int) -> np.ndarray:
    """The lowest key of each of ``parts`` equal ranges of keys."""
    return np.array([(part << 64) // parts for part in range(parts)], np.uint64)


def tell(rows: pa.Table) -> pa.Table:
    """Counts over all blocks, for each block's n-grams of one length in one range of keys."""
    asked = [np.frombuffer(keys, np.uint64) for keys in rows["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(own, np.uint32) for own in rows["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    ends = np.cumsum([len(keys) for keys in asked])[:-1]
    told = [totals[own].astype(np.uint32).tobytes() for own in np.split(place, ends)]
    tokens, words = int(totals.sum()), int(np.count_nonzero(totals))
    size = len(told)
    return pa.table(
        [rows["block"].cast(pa.int64()), rows["n"].cast(pa.int32()), rows["part"].cast(pa.int64()), pa.array(told, pa.binary()), pa.array([tokens] * size, pa.int64()), pa.array([words] * size, pa.int64())],
        ["block", "n", "part", "counts", "tokens", "words"],
    )


def walk(counts: list[list[int]], arcs: list[list[float]], fails: list[list[float]]) -> float:
    """Log probability of one text: at each token, fail to shorter states until one has an arc for it.

    Entry i of each list belongs to token i, list n to states of n words.
    """
    total, state, longest = 0.0, 1, len(arcs) - 1
    for i in range(1, len(arcs[0])):
        while state and not counts[state][i]:
            total += fails[state][i]
            state -= 1
        total += arcs[state][i]
        state = min(state + 1, longest) if counts[0][i] else 0
    return total


def score(rows: pa.Table, told: pa.Table, order: int, strength: float) -> pa.Table:
    """Score a block's texts with the counts that it was told."""
    keys, begins = grams(rows["text"].to_pylist(), order)
    replies = sorted(told.to_pylist(), key=lambda row: (row["n"], row["part"]))
    first = [row for row in replies if row["n"] == 1]
    tokens, words = sum(row["tokens"] for row in first), sum(row["words"] for row in first)
    counts, chance, arcs, fails = [], None, [], []
    for n, column in enumerate(keys, 1):
        known = np.frombuffer(b"".join(row["counts"] for row in replies if row["n"] == n), np.uint32)
        count = known[np.unique(column, return_inverse=True)[1]].astype(np.float64)
        if n == 1:
            # Unknown words together get the share that first sightings had (Witten and Bell).
            chance = np.where(count > 0, count, max(words, 1)) / max(tokens + words, 1)
            fails.append(np.zeros(len(count)))
        else:
            count[column == 0] = 0
            context = np.concatenate(([0.0], counts[-1][:-1]))
            chance = (count + strength * chance) / (context + strength)
            fails.append(np.log10(strength / (context + strength)))
        counts.append(count)
        arcs.append(np.log10(chance))
    base = np.log10((counts[0] + 0.1) / (tokens + 0.1 * (words + 1)))
    known = counts[0] > 0
    out = []
    for a, b in zip(begins[:-1], begins[1:]):
        part = [[column[a:b].tolist() for column in columns] for columns in (counts, arcs, fails)]
        out.append((int(b - a - 1), int(np.count_nonzero(known[a + 1 : b])), float(base[a + 1 : b].sum()), walk(*part)))
    n_tokens, n_known, base_score, scores = zip(*out)
    return pa.table(
        [rows["doc_id"], pc.invert(rows["learn"]), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array([tokens] * len(out), pa.int64()), pa.array(base_score, pa.float64()), pa.array(scores, pa.float64())],
        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    )


def scored(docs: DataFrame, order: int = 2, strength: float = 100.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score each row of ``doc_id``, ``text`` and ``learn`` (whether the model learns from it).

    ``strength`` is the weight, in tokens, of shorter contexts against what was
    seen after a context.  A null text is empty; its only token is the end.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(lambda rows: ask(rows, order, blocks), ASKED)
    told = asked.groupBy("part", "n").applyInArrow(tell, TOLD)
    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def by_block(left: pa.Table, right: pa.Table) -> pa.Table:
        return score(left, right, order, strength)

    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(by_block, kind)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them.

    ``base_score`` is that of single words with 0.1 added to each count.
    """
    learn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 != 0
    return scored(table(spark, folder, "documents").select("doc_id", "text", learn.alias("learn")))
