"""Removing long passages that occur more than once in the corpus.

Every byte within a 400-byte string that also starts elsewhere is removed.

1. In each distinct text, the lowest hashes of 128-byte strings among their
   neighbours are anchors.  Every 400-byte string has one, at the same place in
   each copy of it.
2. Anchors whose hash occurs once in the corpus drop out.
3. The surroundings of the others are sorted by what follows the anchor: a
   multikey quicksort to a shallow depth, then a blind trie for each group that
   still agrees.  A branch of the trie shows how far its members agree to the
   right; sorting them by what precedes shows how far to the left.
4. Each text joins its stretches and drops them.

Texts are dealt into blocks of bounded size, copies collapsed.  Only anchors and
their surroundings travel between blocks.

An anchor in very many places, as in a licence or a line repeated without end,
would make one group too large to sort.  There, each block sends one hash for
each different 400-byte string around the anchor, and gets back those that
occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table
from tidepool.llm.word_arrays import CODES, FACTOR, mixed

LENGTH = 400
ANCHOR = 128
SHALLOW = 16  # bytes after the anchor that the quicksort looks at
BLOCK_BYTES = 8_000_000
FREQUENT = 10_000  # places of one anchor that are sorted together at most


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The lowest or highest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def string_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the string of ``length`` bytes at each place of a text that has as many or more.

    Hashes of strings of 1, 2, 4... bytes are joined as the binary digits of ``length`` say.
    """
    part, factor, size = CODES[np.frombuffer(text, np.uint8)], np.array([FACTOR]), 1
    whole, scale = None, np.ones(1, np.uint64)
    while True:
        if length & size:
            whole = part if whole is None else part[: len(whole) - size] * scale + whole[size:]
            scale = scale * factor
        if size * 2 > length:
            return mixed(whole)
        part = part[:-size] * factor + part[size:]
        factor, size = factor * factor, size * 2


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text of LENGTH bytes or more."""
    hashes = string_hashes(text, ANCHOR)
    width = LENGTH - ANCHOR + 1
    lowest = sliding(hashes, width, np.minimum)
    # A hash is the lowest of some window that holds it if the highest of these windows' lowest hashes is its own.
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate((edge, lowest, edge)), width, np.maximum) == hashes)
    return places, hashes[places].view(np.int64)


def agreeing(left: bytes, right: bytes) -> int:
    """Length of the common start of two strings."""
    low, high = 0, min(len(left), len(right))
    if left[:high] == right[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle
    return low


def quicksorted(members: list[int], texts: list[bytes], depth: int, most: int) -> Iterator[list[int]]:
    """Groups of members in order, each agreeing up to ``most`` bytes: multikey quicksort."""
    if len(members) < 2 or depth == most:
        yield members
        return
    pivot = texts[members[len(members) // 2]][depth : depth + 1]
    lower, equal, higher = [], [], []
    for member in members:
        byte = texts[member][depth : depth + 1]
        (equal if byte == pivot else lower if byte < pivot else higher).append(member)
    if lower:
        yield from quicksorted(lower, texts, depth, most)
    if pivot:
        yield from quicksorted(equal, texts, depth + 1, most)
    else:
        yield equal
    if higher:
        yield from quicksorted(higher, texts, depth, most)


class Branch:
    """A node of a blind trie: where its members part, and the branch or leaf for each next byte."""

    __slots__ = ("depth", "ways")

    def __init__(self, depth: int, ways: dict[bytes, Branch | list[int]]):
        self.depth, self.ways = depth, ways


def blind_trie(members: list[int], texts: list[bytes]) -> Branch | list[int]:
    """A trie that keeps only the places where texts part; a leaf lists equal texts.

    A new text first follows the branches without looking at the bytes between
    them.  One comparison with any text found there gives its place.
    """
    root: Branch | list[int] = [members[0]]
    for member in members[1:]:
        text, node = texts[member], root
        while isinstance(node, Branch):
            node = node.ways.get(text[node.depth : node.depth + 1]) or next(iter(node.ways.values()))
        other = texts[node[0]]
        common = agreeing(text, other)
        if common == len(text) == len(other):
            node.append(member)
            continue
        above, node = None, root
        while isinstance(node, Branch) and node.depth < common:
            above, node = node, node.ways[text[node.depth : node.depth + 1]]
        way = text[common : common + 1]
        if isinstance(node, Branch) and node.depth == common:
            node.ways[way] = [member]
            continue
        parted = Branch(common, {other[common : common + 1]: node, way: [member]})
        if above is None:
            root = parted
        else:
            above.ways[text[above.depth : above.depth + 1]] = parted
    return root


def agreeing_before(members: list[int], before: list[bytes], depth: int) -> Iterator[tuple[int, int, int]]:
    """The stretches of members that agree on ``depth`` bytes from the anchor on, as `stretches` gives them."""
    order, need = sorted(members, key=before.__getitem__), LENGTH - depth
    texts = [before[member] for member in order]
    # Most neighbours part too soon to matter, which one comparison shows.
    shared = [0, *(agreeing(a, b) if a[:need] == b[:need] else 0 for a, b in zip(texts, texts[1:])), 0]
    for member, left, right in zip(order, shared, shared[1:]):
        if max(left, right) >= need:
            yield member, max(left, right), depth


def stretches(before: list[bytes], after: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(member, left, right)``: bytes on both sides of an anchor that a member shares with another, LENGTH or more.

    ``before`` holds the bytes before each anchor in reverse, ``after`` those
    from the anchor on.
    """

    def visit(node: Branch | list[int]) -> Iterator[tuple[int, int, int]]:
        waiting, branches = [node], []
        while waiting:
            at = waiting.pop()
            branches.append(at)
            if isinstance(at, Branch):
                waiting += at.ways.values()
        held: dict[int, list[int]] = {}
        for at in reversed(branches):
            if isinstance(at, Branch):
                held[id(at)] = [member for way in at.ways.values() for member in held.pop(id(way))]
            else:
                held[id(at)] = at
            if len(held[id(at)]) > 1:
                yield from agreeing_before(held[id(at)], before, at.depth if isinstance(at, Branch) else len(after[at[0]]))
                # Of members with the same bytes before, one is enough to compare with others further up: none of them can gain there.
                held[id(at)] = list({before[member]: member for member in held[id(at)]}.values())

    if len(after) == 2:
        left, right = agreeing(*before), agreeing(*after)
        if left + right >= LENGTH:
            yield from ((0, left, right), (1, left, right))
        return
    if len(set(after)) == 1:
        yield from agreeing_before(list(range(len(after))), before, len(after[0]))
        return
    shallow = ANCHOR + SHALLOW
    groups = list(quicksorted(list(range(len(after))), after, ANCHOR, shallow))
    if len(groups) > 1:
        # Members of different groups part within the shallow depth, and may still share enough to the left.
        yield from shallow_stretches(before, after, shallow)
    for group in groups:
        if len(group) > 1:
            yield from visit(blind_trie(group, after))


def shallow_stretches(before: list[bytes], after: list[bytes], most: int) -> Iterator[tuple[int, int, int]]:
    """Stretches of members that agree on fewer than ``most`` bytes from the anchor on."""
    need = LENGTH - most
    for depth in range(ANCHOR, most):
        groups: dict[bytes, list[int]] = {}
        for member, text in enumerate(after):
            if len(text) >= depth and len(before[member]) > need:
                groups.setdefault(text[ANCHOR:depth] + before[member][: LENGTH - depth], []).append(member)
        for members in groups.values():
            if len(members) > 1 and len({after[member][depth : depth + 1] for member in members}) > 1:
                yield from agreeing_before(members, before, depth)


def by_hash(texts: list[str]) -> dict[str, bytes]:
    """Encoded texts by their MD5 digest, the name that a text has in all steps."""
    encoded = [text.encode("utf-8") for text in texts]
    return {hashlib.md5(text).hexdigest(): text for text in encoded}


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different anchors of each block, and how many places each has there."""
    for batch in batches:
        for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            hashes, times = np.unique(np.concatenate([anchors(text.encode("utf-8"))[1] for text in texts.as_py()]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": hashes, "block": np.full(len(hashes), block), "times": times})


def strings_around(text: bytes, places: np.ndarray) -> np.ndarray:
    """Hashes of the LENGTH-byte strings of a text that hold one of the anchors at ``places``."""
    if not len(places):
        return np.zeros(0, np.uint64)
    hashes = string_hashes(text, LENGTH)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, np.maximum(places - LENGTH + ANCHOR, 0), 1)
    np.add.at(change, np.minimum(places + 1, len(hashes)), -1)
    return hashes[change[:-1].cumsum() > 0]


def surroundings(blocks: pa.Table, repeated: pa.Table) -> pa.Table:
    """What precedes and follows each repeated anchor in a block's texts.

    For frequent anchors there is a row without a text for each different
    string around them: its hash as ``anchor`` and its count as ``place``.
    """
    repeated = repeated.sort_by("anchor")
    known, frequent = repeated["anchor"].to_numpy(), repeated["frequent"].to_numpy()
    texts = by_hash([text for row in blocks["texts"].to_pylist() for text in row]) if len(known) else {}
    anchor, same, place, before, after, strings = [], [], [], [], [], [np.zeros(0, np.uint64)]
    for name, text in texts.items():
        places, hashes = anchors(text)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        found = known[at] == hashes
        strings.append(strings_around(text, places[found & frequent[at]]))
        sorted_later = found & ~frequent[at]
        own = places[sorted_later].tolist()
        anchor += hashes[sorted_later].tolist()
        same += [name] * len(own)
        place += own
        before += [text[max(0, start - LENGTH + ANCHOR) : start][::-1] for start in own]
        after += [text[start : start + LENGTH] for start in own]
    hashes, counts = np.unique(np.concatenate(strings), return_counts=True)
    nothing = [None] * len(hashes)
    columns = [anchor + hashes.view(np.int64).tolist(), same + nothing, place + counts.tolist(), before + nothing, after + nothing]
    kinds = [("anchor", pa.int64()), ("same", pa.string()), ("place", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]
    out = pa.table(columns, pa.schema(kinds))
    block = blocks["block"][0].as_py() if blocks.num_rows else None
    return out.add_column(1, "block", pa.array([block] * len(out), pa.int64()))


def repeated_strings(rows: pa.Table) -> pa.Table:
    """The strings that occur twice or more over all blocks: a row without a text for each block, with the hash as ``start``."""
    _, group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)
    twice = rows.filter(pa.array(np.bincount(group, rows["place"].to_numpy())[group] > 1))
    return twice.select(["block", "same", "anchor"]).rename_columns(["block", "same", "start"]).append_column("end", pa.nulls(twice.num_rows, pa.int64()))


def compare_anchors(rows: pa.Table) -> pa.Table:
    """The repeated stretches around the anchors of one part of all hashes, and the part's repeated strings."""
    strings = repeated_strings(rows.filter(pc.is_null(rows["same"])))
    rows = rows.filter(pc.is_valid(rows["same"])).sort_by("anchor")
    hashes = rows["anchor"].to_numpy()
    cuts = [0, *(np.flatnonzero(hashes[1:] != hashes[:-1]) + 1).tolist(), len(hashes)]
    before, after, place = rows["before"].to_pylist(), rows["after"].to_pylist(), rows["place"].to_pylist()
    at, start, end = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        # All stretches of a member hold its anchor, so together they are one.
        reach: dict[int, tuple[int, int]] = {}
        for member, left, right in stretches(before[a:b], after[a:b]):
            most = reach.get(member, (0, 0))
            reach[member] = max(most[0], left), max(most[1], right)
        for member, (left, right) in reach.items():
            at.append(a + member)
            start.append(place[a + member] - left)
            end.append(place[a + member] + right)
    found = rows.select(["block", "same"]).take(pa.array(at, pa.int64()))
    return pa.concat_tables([found.append_column("start", pa.array(start, pa.int64())).append_column("end", pa.array(end, pa.int64())), strings])


def places_of(strings: np.ndarray, text: bytes) -> Iterator[tuple[int, int]]:
    """The stretches of a text covered by strings with the given sorted hashes."""
    hashes = string_hashes(text, LENGTH)
    at = np.flatnonzero(strings[np.minimum(np.searchsorted(strings, hashes), len(strings) - 1)] == hashes)
    if len(at):
        gaps = np.flatnonzero(np.diff(at) > 1)
        yield from zip(at[np.concatenate(([0], gaps + 1))].tolist(), (at[np.concatenate((gaps, [len(at) - 1]))] + LENGTH).tolist())


def cleaned(blocks: pa.Table, found: pa.Table) -> pa.Table:
    """Sizes and digest of what is left of each text of a block that has repeated stretches."""
    texts = by_hash([text for row in blocks["texts"].to_pylist() for text in row]) if found.num_rows else {}
    strings = np.sort(found.filter(pc.is_null(found["same"]))["start"].to_numpy().view(np.uint64))
    found = found.filter(pc.is_valid(found["same"]))
    stretched = list(zip(*(found[name].to_pylist() for name in ("same", "start", "end"))))
    if len(strings):
        stretched += [(same, *place) for same, text in texts.items() for place in places_of(strings, text)]
    out, spans = [], {}
    for same, start, end in sorted(stretched):
        own = spans.setdefault(same, [])
        if own and start <= own[-1][1]:
            own[-1][1] = max(own[-1][1], end)
        else:
            own.append([start, end])
    for same, own in spans.items():
        text = texts[same]
        kept = b"".join(text[a:b] for a, b in zip([0, *(end for _, end in own)], [*(start for start, _ in own), len(text)]))
        out.append({"same": same, "removed": len(text) - len(kept), "spans": len(own), "kept": hashlib.sha256(kept).hexdigest()})
    return pa.Table.from_pylist(out, pa.schema([("same", pa.string()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.string())]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """Per row: ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256``.

    A null text is empty.  Texts under 400 bytes lose nothing; longer texts that
    occur in several rows are removed whole from all of them.
    """
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumns({"n_bytes": F.octet_length("text").cast("long"), "same": F.md5(F.col("text").cast("binary"))})
    long_rows = rows.where(F.col("n_bytes") >= LENGTH)
    blocks = (long_rows.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes + 1
    # Collecting sets joins the copies of a text before they are shuffled.
    dealt = long_rows.groupBy(F.pmod(F.xxhash64("same"), F.lit(blocks)).alias("block")).agg(F.collect_set("text").alias("texts"))
    # Both uses of the anchors read all columns, so that Spark finds and shuffles them once.
    found = dealt.mapInArrow(find_anchors, "anchor long, block long, times long").repartition("anchor")
    places = found.groupBy("anchor").agg(F.sum(F.when(F.col("block").isNotNull(), F.col("times"))).alias("places")).where("places > 1")
    repeated = found.join(places.select("anchor", (F.col("places") > frequent).alias("frequent")), "anchor")
    around = dealt.groupBy("block").cogroup(repeated.groupBy("block"))
    around = around.applyInArrow(surroundings, "anchor long, block long, same string, place long, before binary, after binary")
    part = F.pmod(F.col("anchor"), F.lit(blocks)).alias("part")
    stretched = around.groupBy(part).applyInArrow(compare_anchors, "block long, same string, start long, end long")
    left = dealt.groupBy("block").cogroup(stretched.groupBy("block")).applyInArrow(cleaned, "same string, removed long, spans long, kept string")
    copies = long_rows.groupBy("same").agg(F.count("*").alias("copies")).where("copies > 1")
    own = rows.select(key, "n_bytes", "same", F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    joined = own.join(left.join(copies, "same", "full"), "same", "left")
    everywhere = F.col("copies").isNotNull()
    return joined.select(
        key,
        "n_bytes",
        F.when(everywhere, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(everywhere, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(everywhere, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept", "whole")).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages found elsewhere."""
    return without_repeats(table(spark, folder, "documents"))
