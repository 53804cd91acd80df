"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide
over a window's bytes; each keeps its highest response, and a softmax layer
turns the responses into languages.  A text's windows vote with their log
probabilities, so that all of it counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table
from tidepool.llm.word_arrays import spans

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
LETTER = regex.compile(r"\p{L}")
PARTS = 4  # places of a long text that the network learns from
CHUNK_BYTES = 500_000


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts as rows of WINDOW bytes, padded with 0, and each text's number of rows."""
    encoded = [text.lower().encode("utf-8") for text in texts]
    rows = np.array([max(1, -(-len(text) // WINDOW)) for text in encoded])
    data = b"".join(text.ljust(n * WINDOW, b"\0") for text, n in zip(encoded, rows.tolist()))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), rows


@dataclass
class Network:
    """For each width, the filters' weight of each byte at each place; then the layer from filters to languages."""

    languages: list[str]
    filters: list[np.ndarray]  # of shape (width, 256, FILTERS)
    layer: np.ndarray
    bias: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each window, at least 0, and where it is."""
        highest, where = [], []
        for weights in self.filters:
            width = len(weights)
            response = weights[0][rows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                response += weights[k][rows[:, k : WINDOW - width + 1 + k]]
            where.append(response.argmax(1))
            highest.append(np.take_along_axis(response, where[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(highest, 1), 0), np.concatenate(where, 1)

    def log_chances(self, pooled: np.ndarray) -> np.ndarray:
        """Log probability of each language in each window."""
        scores = pooled @ self.layer + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.05, seed: int = 3) -> Network:
    """Fit a network to labelled texts by gradient descent with momentum-free adaptive steps."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    rows, counts = windows(texts)
    labels = np.repeat([names.index(name) for name in languages], counts)
    net = Network(
        names,
        [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    values = [*net.filters, net.layer, net.bias]
    seen = [np.full_like(value, 1e-6) for value in values]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in np.split(order, range(64, len(order), 64)):
            pooled, where = net.pooled(rows[at])
            error = np.exp(net.log_chances(pooled))
            error[np.arange(len(at)), labels[at]] -= 1
            error /= len(at)
            back = (error @ net.layer.T) * (pooled > 0)
            steps = []
            for w, width in enumerate(WIDTHS):
                part = slice(w * FILTERS, (w + 1) * FILTERS)
                step = np.zeros_like(net.filters[w])
                for k in range(width):
                    byte = np.take_along_axis(rows[at], where[:, part] + k, 1)
                    np.add.at(step[k], (byte, np.arange(FILTERS)[None, :]), back[:, part])
                steps.append(step)
            steps += [pooled.T @ error, error.sum(0)]
            for value, total, step in zip(values, seen, steps):
                total += step * step
                value -= rate * step / np.sqrt(total)
    return net


def predicted(text: str, net: Network, spark: SparkSession) -> Column:
    """A struct column with the language of ``text`` and its score.

    The score is the languages' share after averaging the log probabilities of
    all windows.  Texts that are null or without letters are ``und``, score 0.
    """
    shared = spark.sparkContext.broadcast(net)

    def predict(texts: pa.Array) -> pa.Array:
        net = shared.value
        values = [text or "" for text in texts.to_pylist()]
        names, scores = [], []
        for start, end in spans(map(len, values), CHUNK_BYTES):
            rows, counts = windows(values[start:end])
            # A long text is more than one step of the network, so that memory stays bounded.
            steps = [net.log_chances(net.pooled(rows[at : at + 2048])[0]) for at in range(0, len(rows), 2048)]
            votes = np.add.reduceat(np.concatenate(steps), np.concatenate(([0], np.cumsum(counts)[:-1]))) / counts[:, None]
            share = np.exp(votes - votes.max(1, keepdims=True))
            names += [net.languages[k] for k in votes.argmax(1)]
            scores += (1 / share.sum(1)).tolist()
        unsure = [not LETTER.search(text) for text in values]
        return pa.StructArray.from_arrays(
            [pa.array(["und" if no else name for no, name in zip(unsure, names)], pa.string()), pa.array([0.0 if no else score for no, score in zip(unsure, scores)], pa.float64())],
            ["lang", "score"],
        )

    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)


def spread(text: str, chars: int) -> Column:
    """``chars`` characters of a text, in equal parts from its start to its end; all of a shorter text."""
    part = chars // PARTS
    starts = [F.floor((F.char_length(text) - part) * k / (PARTS - 1)).cast("int") + 1 for k in range(PARTS)]
    parts = F.concat_ws(" ", *[F.substring(F.col(text), start, F.lit(part)) for start in starts])
    return F.when(F.char_length(text) <= chars, F.col(text)).otherwise(parts)


def fitted(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600, chars: int = 1024) -> Network:
    """A network fitted on about ``per_language`` texts of each language, ``chars`` characters from all parts of each."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = {row[0]: row[1] for row in labelled.where(F.col(language).isNotNull()).groupBy(language).count().collect()}
    if not sizes:
        return train([""], ["und"], epochs=0)
    sample = usable.select(spread(text, chars), language).sampleBy(language, {name: min(1.0, per_language / count) for name, count in sizes.items()}, 5)
    rows = sorted(map(tuple, sample.collect())) or [("", "und")]
    return train(*map(list, zip(*rows)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a language."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    net = fitted(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predicted("text", net, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
