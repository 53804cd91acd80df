"""Finding test items in documents, small edits included.

An item with room for k edits is cut into k+1 pieces.  Wherever the item occurs
with at most k edits, one piece is intact.  So every exact hit of a piece names
a stretch of text, and Myers' bit-parallel distance decides on it.  Case and
white space don't count: texts are lower-cased and words joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table

MATCH = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
CHARS_PER_EDIT = 10
ITEM_BLOCK_CHARS = 4_000_000
FRAGMENT = 4  # characters


def plain(text: str | None) -> str:
    """Lower-case words with one space between them."""
    return " ".join((text or "").lower().split())


def nearest(item: str, text: str, most: int) -> tuple[int, int] | None:
    """``(edits, end)`` of the best place in ``text`` for ``item``, if it needs ``most`` edits at most."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = every, 0, len(item)
    best = (most + 1, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise = down | ~(across | up) & every
        fall = up & across
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
        # A match may start anywhere, so nothing is carried into the lowest bit.
        rise, fall = rise << 1 & every, fall << 1 & every
        equal |= down
        up, down = fall | ~(equal | rise) & every, rise & equal
        best = min(best, (edits, end))
    return best if best[0] <= most else None


class _Items:
    """The pieces of a block of items, and the search for them."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items = [(key, text, len(text) // chars_per_edit) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * k // (most + 1) for k in range(most + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()
        # An edit spoils one fragment at most, so a match holds all others.
        self.fragments = [[text[i : i + FRAGMENT] for i in range(0, len(text) - FRAGMENT + 1, FRAGMENT)] for _, text, _ in self.items]

    def nearest(self, n: int, text: str) -> tuple[int, int] | None:
        """`nearest` for an item, unless too few of its fragments are in ``text`` for a match."""
        _, item, most = self.items[n]
        fragments = self.fragments[n]
        return nearest(item, text, most) if sum(map(text.__contains__, fragments)) >= len(fragments) - most else None

    def matches(self, text: str) -> list[dict]:
        """The best match of each item in ``text``."""
        starts: dict[int, list[int]] = {}
        for last, (size, found) in self.pieces.iter(text):
            for n, offset in found:
                starts.setdefault(n, []).append(last + 1 - size - offset)
        out = []
        for n, begun in starts.items():
            key, item, most = self.items[n]
            hits = [(found[0], low + found[1]) for low, high in _stretches(sorted(begun), len(item), most) if (found := self.nearest(n, text[low:high]))]
            if hits:
                edits, end = min(hits)
                out.append({"item_id": key, "start": max(0, end - len(item)), "end": end, "edits": edits})
        return sorted(out, key=lambda match: match["item_id"])


def _stretches(starts: list[int], size: int, most: int) -> Iterator[tuple[int, int]]:
    """The parts of a text to search, given where the item may start; overlapping ones are joined."""
    low, high = None, 0
    for start in starts:
        begin, end = max(0, start - most), start + size + most
        if low is not None and begin <= high:
            high = max(high, end)
            continue
        if low is not None:
            yield low, high
        low, high = begin, end
    if low is not None:
        yield low, high


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of a bounded number of characters."""
    block, size = [], 0
    for row in items.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).toLocalIterator():
        if words := plain(row[1]):
            block.append((row[0], words))
            size += len(words)
        if size >= ITEM_BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def item_matches(text: str, items: DataFrame, key: str = "item_id", item_text: str = "text", chars_per_edit: int = CHARS_PER_EDIT) -> Column:
    """An array column of the items found in the column ``text``.

    An item may differ by one edit for each ``chars_per_edit`` characters.
    ``end`` counts characters of the plain text; ``start`` is ``end`` less the
    item's length.  Null and empty texts match nothing, and null, empty and
    keyless items are never found.  Items are held in blocks; each block is one
    pass over the texts, so any number of items is searched for.
    """
    spark = items.sparkSession

    def search(block: list[tuple[int, str]]) -> Column:
        shared, ready = spark.sparkContext.broadcast(block), []

        def find(texts: pa.Array) -> pa.Array:
            if not ready:
                ready.append(_Items(shared.value, chars_per_edit))
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
            return pa.array([ready[0].matches(plain(value.as_py())) for value in texts], kind)

        return F.arrow_udf(find, MATCH)(text)

    found = [search(block) for block in _blocks(items, key, item_text) if block]
    return F.concat(*found) if found else F.lit(None).cast(MATCH)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its best match."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(item_matches("text", table(spark, folder, "benchmark"))).alias("match"))
    return found.select("doc_id", "match.*")
