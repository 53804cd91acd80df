"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is the multiset of its five-word shingles.  Each shingle is a Poisson
process whose rate is its count; a register keeps the shingle that arrives
first.  Two texts agree on a register with the probability Jaccard similarity.
Texts that agree on all registers of a band are candidates, and the similarity
of their shingles decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, table
from tidepool.llm.word_arrays import FACTOR, mixed, spans, word_hashes

SHINGLE = 5
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares a band with a chance of 0.99995
SKETCH = "struct<bands:array<bigint>,shingles:binary>"
SLOTS = 128  # counts of shingles by which pairs are judged before they are compared
CHUNK_CHARS = 2_000_000


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the text that each belongs to.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    place = np.arange(len(words))
    end = starts[1:][owner]
    keys = words.copy()
    for k in range(1, SHINGLE):
        after = np.zeros_like(words)
        after[:-k] = words[k:]
        keys = mixed(keys * FACTOR + np.where(place + k < end, after, np.uint64(0)))
    whole = (place + SHINGLE <= end) | (place == starts[:-1][owner])
    return keys[whole], owner[whole]


def registers(keys: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The first shingle to arrive at each register of each text.

    All shingles take their next arrival together.  One whose arrival comes
    after the latest register of its text can change nothing more and stops.
    """
    size = BANDS * ROWS
    times, first = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    now, draw = np.zeros(len(keys)), keys
    while len(keys):
        draw = mixed(draw + FACTOR)
        now = now - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53) / counts
        at = owner * size + (mixed(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, at, now)
        won = times[at] == now
        first[at[won]] = keys[won]
        more = now < times.reshape(texts, size).max(1)[owner]
        keys, owner, counts, now, draw = keys[more], owner[more], counts[more], now[more], draw[more]
    return first.reshape(texts, BANDS, ROWS)


def sketches(texts: pa.Array) -> pa.Array:
    """Band keys and packed sorted shingles of each text; null without words."""
    values, bands, packed = texts.to_pylist(), [], []
    for start, stop in spans((len(text or "") for text in values), CHUNK_CHARS):
        keys, owner = shingles(values[start:stop])
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))[: len(keys)])
        counts = np.diff(np.concatenate((new, [len(keys)]))).astype(np.float64)
        arrived = registers(keys[new], owner[new], counts, stop - start)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), arrived.shape[:2])
        for row in range(ROWS):
            band = mixed(band * FACTOR + arrived[:, :, row])
        ends = np.searchsorted(owner, np.arange(stop - start + 1))
        short = (keys >> np.uint64(32)).astype(np.uint32)
        bands += [row.tolist() if a < b else None for row, a, b in zip(band.view(np.int64), ends, ends[1:])]
        packed += [short[a:b].tobytes() if a < b else None for a, b in zip(ends, ends[1:])]
    mask = pa.array([row is None for row in bands], pa.bool_())
    return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())], ["bands", "shingles"], mask=mask)


def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shared shingles over all shingles, repeats counted, of packed shingle lists."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
        keys, place = np.unique(np.concatenate((a, b)), return_inverse=True)
        own, other = np.bincount(place[: len(a)], minlength=len(keys)), np.bincount(place[len(a) :], minlength=len(keys))
        out.append(float(np.minimum(own, other).sum() / np.maximum(own, other).sum()))
    return pa.array(out, pa.float64())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for the nodes of ``low`` < ``high`` links.

    Every node hooks onto its smallest smaller neighbour, chains are followed
    to their ends, and links between the ends are what is left.  Each round at
    least halves the nodes; all of it runs on tables of ids.
    """
    found = None
    links = cut(links.distinct(), "links")
    while not links.isEmpty():
        hooks = cut(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "hooks")
        while True:
            next_ = hooks.select(F.col("node").alias("root"), F.col("root").alias("after"))
            longer = cut(hooks.join(next_, "root", "left").select("node", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "hooks")
            hooks = longer.drop("moved")
            if longer.where("moved").isEmpty():
                break
        onto = hooks.select(F.col("node").alias("root"), F.col("root").alias("after"))
        if found is None:
            found = hooks
        else:
            found = cut(found.join(onto, "root", "left").select("node", F.coalesce("after", "root").alias("root")).unionByName(hooks), "roots")
        ends = (
            links.join(onto.toDF("low", "low_root"), "low", "left")
            .join(onto.toDF("high", "high_root"), "high", "left")
            .select(F.coalesce("low_root", "low").alias("a"), F.coalesce("high_root", "high").alias("b"))
        )
        links = cut(ends.where("a != b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), "links")
    return found if found is not None else links.toDF("node", "root")


def numbered(packed: np.ndarray) -> np.ndarray:
    """Keys of a text's sorted shingles in which each repeat has a key of its own."""
    new = np.concatenate(([True], packed[1:] != packed[:-1]))
    place = np.arange(len(packed))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(packed.astype(np.uint64) + repeat.astype(np.uint64) * FACTOR)


def compared(pairs: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """The distinct ``pairs`` of ``id`` and ``centre`` whose similarity is ``least`` or more."""
    return (
        pairs.select("id", "centre").distinct().join(packed, "id")
        .join(packed.toDF("centre", "others"), "centre")
        .where(F.length("shingles") >= F.length("others") * least)
        .where(F.length("others") >= F.length("shingles") * least)
        .where(F.arrow_udf(similarity, "double")("shingles", "others") >= least)
        .select("id", "centre")
    )


def tallies(keys: pa.Array) -> pa.Array:
    """How many of each text's keys fall into each of SLOTS slots."""
    owner = np.repeat(np.arange(len(keys)), pc.list_value_length(keys).to_numpy(zero_copy_only=False))
    slot = keys.flatten().to_numpy().view(np.uint64) % np.uint64(SLOTS)
    counts = np.bincount(owner * SLOTS + slot.astype(np.int64), minlength=len(keys) * SLOTS).astype(np.int32)
    return pa.array(list(counts.reshape(len(keys), SLOTS)), pa.list_(pa.int32()))


def crossing_pairs(texts: DataFrame, least: float) -> DataFrame:
    """All links between rows of ``id``, ``root`` and ``shingles`` whose ``root`` differs.

    Put the shingles of all texts in one order: first those that no two classes
    share, then rare before frequent ones.  The first shingle that two similar
    texts share stands near the start of both: if it came later, too few would
    be left to share.  So only texts that meet there are compared.  A passage
    that many texts hold is frequent and stands at the end, where it brings
    nobody together.  Shingles with the same holders bring the same texts
    together, so each such set of holders counts once.  Two texts share at most
    the smaller count of each slot of shingles; pairs that can't reach ``least``
    by that are dropped as they meet.
    """
    keys = F.arrow_udf(lambda packed: pa.array([numbered(np.frombuffer(row.as_py(), np.uint32)).view(np.int64) for row in packed], pa.list_(pa.int64())), "array<bigint>")
    held = cut(texts.select("id", "root", F.explode(keys("shingles")).alias("key")), "shingles")
    shared = held.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("holders"), F.min("root").alias("a"), F.max("root").alias("b"))
    ranked = held.join(shared.where("a != b").select("key", "n", "holders"), "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key", "holders"))).alias("open"))
    sized = ranked.join(texts.select("id", "root", (F.length("shingles") / 4).cast("int").alias("size")), "id")
    sized = sized.withColumn("tally", F.arrow_udf(tallies, "array<int>")("open.key"))
    placed = sized.select("id", "root", "size", "tally", F.posexplode("open").alias("at", "key"), (F.col("size") - F.size("open")).alias("closed"))
    placed = placed.select("id", "root", "size", "tally", "key.holders", (F.col("closed") + F.col("at")).alias("place"))
    starts = placed.where(F.col("size") - F.col("place") >= F.col("size") * least - 1e-6)
    starts = cut(starts.groupBy("holders", "id", "root", "size").agg(F.min("place").alias("place"), F.first("tally").alias("tally")), "starts")
    # Texts of the class that holds most of a set are compared with those of other classes only.
    main = starts.groupBy("holders", "root").agg(F.count("*").alias("n")).groupBy("holders").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
    starts = cut(starts.join(main.where("roots > 1").select("holders", "main"), "holders"), "starts")
    others = starts.where("root != main").select("holders", F.col("id").alias("centre"), F.col("root").alias("root_"), F.col("size").alias("size_"), F.col("place").alias("place_"), F.col("tally").alias("tally_"))
    left = F.least(F.col("size") - F.col("place"), F.col("size_") - F.col("place_"))
    met = starts.join(others, "holders").where("root != root_ and (root = main or id < centre)")
    needed = (F.col("size") + F.col("size_")) * (least / (1 + least)) - 1e-6
    common = F.aggregate(F.zip_with("tally", "tally_", lambda own, other: F.least(own, other)), F.lit(0), lambda total, count: total + count)
    met = met.where(left >= needed).where(common >= needed)
    return compared(met.select(F.least("id", "centre").alias("id"), F.greatest("id", "centre").alias("centre")), texts.select("id", "shingles"), least)


def mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``buckets`` of each ``id``, one a row, that hold texts of several classes.

    ``root`` is the text's class, and ``centre`` a text of the bucket's smallest class.
    """
    placed = members.join(classes.toDF("id", "root"), "id", "left").select(F.explode("buckets").alias("bucket"), "id", F.coalesce("root", "id").alias("root"))
    centres = placed.groupBy("bucket").agg(F.min(F.struct("root", "id")).alias("centre"), F.max("root").alias("last"))
    return placed.join(centres.where("centre.root != last").select("bucket", "centre"), "bucket")


def similar_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Links that join all rows of ``id`` and ``sketch`` whose similarity is ``least`` or more.

    First, large families are settled: each text is compared with one text of
    another class in its bucket, within one band, within the next, and then
    within all bands, whose buckets hold few different classes by then.  Last, all
    links between the classes that still share a bucket are looked for, so that
    none is lost.
    """
    rows = cut(texts, "sketches").where("sketch is not null")
    packed = rows.select("id", F.col("sketch.shingles").alias("shingles"))
    classes = rows.select(F.col("id").alias("node"), F.col("id").alias("root")).where("false")
    links = classes.toDF("low", "high")
    for buckets in (F.slice("sketch.bands", 1, 1), F.slice("sketch.bands", 2, 1), F.col("sketch.bands")):
        members = cut(mixed_buckets(rows.select("id", buckets.alias("buckets")), classes), "buckets")
        pairs = members.where("root != centre.root").select("id", F.col("centre.id").alias("centre"))
        matched = cut(compared(pairs, packed, least), "matched")
        links = links.unionByName(matched.select(F.least("id", "centre").alias("low"), F.greatest("id", "centre").alias("high")))
        classes = cut(components(links), "classes")
    left = mixed_buckets(members.select("id", F.array("bucket").alias("buckets")), classes).select("id", "root").distinct()
    crossing = crossing_pairs(cut(left.join(packed, "id"), "open"), least)
    return classes.select(F.col("root").alias("low"), F.col("node").alias("high")).unionByName(crossing.toDF("low", "high"))


def text_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key``, ``digest`` of the text, ``class_id`` and ``leads`` for each row.

    ``class_id`` is the smallest key among a row's direct and indirect
    near-duplicates, and ``leads`` is true for the one text of the class that
    stands for it.  Equal texts share one sketch and are never compared.  Rows
    without words have no digest and are in no class but their own: their
    ``class_id`` is ``key``.  A row with a null key only joins the class of an
    equal text.  Different texts of one key are different documents.
    """
    sketch = F.arrow_udf(sketches, SKETCH).asNondeterministic()
    keyed = docs.select(F.col(key).alias("id"), F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.md5(F.col(text).cast("binary"))).alias("same"), F.col(text).alias("whole"))
    usable = keyed.where("id is not null and same is not null")
    copies = cut(usable.groupBy("same").agg(F.min("id").alias("first")).withColumn("node", F.monotonically_increasing_id()), "copies")
    # Joined by its first holder, each text is read from one row of its group of copies.
    firsts = usable.join(copies.select("same", F.col("first").alias("id"), "node"), ["same", "id"]).dropDuplicates(["same", "id"])
    classes = components(similar_pairs(firsts.select(F.col("node").alias("id"), sketch("whole").alias("sketch")), least))
    rooted = copies.join(classes, "node", "left").select("same", "first", F.coalesce("root", "node").alias("root"))
    leaders = rooted.groupBy("root").agg(F.min(F.struct("first", "same")).alias("leader"))
    roots = rooted.join(leaders, "root").select("same", "leader")
    leads = F.coalesce((F.col("id") == F.col("leader.first")) & (F.col("same") == F.col("leader.same")), F.lit(True))
    return keyed.drop("whole").join(roots, "same", "left").select(
        F.col("id").alias(key), F.col("same").alias("digest"), F.coalesce("leader.first", "id").alias("class_id"), leads.alias("leads")
    )


def with_class(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key`` and ``class_id``, the smallest key among a row's direct and indirect near-duplicates."""
    return text_classes(docs, key, text, least).select(key, "class_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return with_class(table(spark, folder, "documents"))
