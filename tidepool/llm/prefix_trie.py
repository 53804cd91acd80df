"""The trie of conversation beginnings, and what its subtrees would save.

Every distinct beginning of a conversation is a node.  An Euler tour enters and
leaves each node once, so a node's subtree is what lies between its two arcs.
The tour is a linked list of arcs that is ranked distributedly: in each round
about a quarter of the arcs is taken out by their predecessors, and then put back
in the opposite order.  The sums at a node's two arcs differ by its subtree's
sum.  No step follows the depth of the trie, and no task gets a whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import cut

FEW = 20_000  # arcs that are ranked in one step once all others are taken out
NONE = -1  # what follows the last arc
TOGETHER = 1000  # width of the ranges of conversation ids that are joined to one text
KEY = ["depth", "one", "two"]


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's beginnings: ``conv_id``, ``depth``, a 128-bit key, the key without the last turn, ``chars`` of it.

    The key of a beginning is the exclusive or of one hash for each turn and its
    place, so it is a running sum, and taking a turn away gives the parent's key.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = narrow.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumn("a", F.xxhash64("depth", "a", "b")).withColumn("b", F.xxhash64("depth", "b", "a"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumn("one", F.bit_xor("a").over(so_far)).withColumn("two", F.bit_xor("b").over(so_far))
    begun = keyed.select("conv_id", *KEY, F.col("one").bitwiseXOR(F.col("a")).alias("one_"), F.col("two").bitwiseXOR(F.col("b")).alias("two_"), "chars")
    zero = F.lit(0).cast("long")
    roots = turns.select("conv_id").unionByName(ids.select("conv_id")).where("conv_id is not null").distinct()
    return begun.unionByName(roots.select("conv_id", *[zero.alias(name) for name in [*KEY, "one_", "two_", "chars"]]))


def joined_ids(begun: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order and joined by commas.

    The ids are joined within ranges; a task then hashes a node's ranges one
    after the other, so it never holds a node's ids together.
    """
    ends = begun.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    ranges = ends.groupBy(*KEY, F.floor(F.col("conv_id") / TOGETHER).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(name).to_pylist() for name in [*KEY, "ids"])):
                if own != node:
                    if node is not None:
                        done.append((*node, so_far.hexdigest()))
                    node, so_far = own, hashlib.sha256(ids.encode())
                else:
                    so_far.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*KEY, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in [*node, so_far.hexdigest()]], [*KEY, "ends_sha256"])

    dealt = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").select(*KEY, "ids")
    return dealt.mapInArrow(digest, "depth long, one long, two long, ends_sha256 string")


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour of ``node``, ``parent`` and ``conv_id``, each with the ``next`` one.

    Arc 2n enters node n and arc 2n + 1 leaves it.  Children are visited in an
    order of hashed blocks, so a node with very many children is no single
    task's work.
    """
    blocks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    children = nodes.where("parent is not null").select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
    within = children.withColumn("after", F.lead("node").over(Window.partitionBy("parent", "block").orderBy("node")))
    firsts = children.groupBy("parent", "block").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    following = firsts.select("parent", "block", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("later"))
    siblings = within.join(following, ["parent", "block"]).select("node", F.coalesce("after", "later").alias("sibling"))
    eldest = firsts.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "block").alias("child"), F.sum("n").alias("n_children"))
    return nodes.join(siblings, "node", "left").join(eldest, "node", "left").select(
        "*",
        F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("after_entering"),
        F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(NONE)).alias("after_leaving"),
    )


def heads(arc: str, turn: int) -> Column:
    """A coin toss for each arc and round; the end of the list always shows heads."""
    return (F.pmod(F.xxhash64(F.col(arc), F.lit(turn)), F.lit(2)) == 0) | (F.col(arc) == NONE)


def ranked(arcs: DataFrame, weights: list[str], few: int = FEW) -> DataFrame:
    """For each ``arc``, the sums of ``weights`` from it to the end of the list that ``next`` forms.

    An arc that shows tails is taken out if its predecessor shows heads: the
    predecessor then stands for both.  When ``few`` arcs are left, their sums are
    found at once, and those of the others follow round by round.
    """
    spark, columns = arcs.sparkSession, ["arc", "next", *weights]
    left, rounds = cut(arcs.select(*columns), "tour"), []
    while left.count() > few:
        turn = len(rounds)
        takes = heads("arc", turn) & ~heads("next", turn)
        before = left.where(takes).select(F.col("next").alias("arc"), F.struct(*columns).alias("by"))
        met = cut(left.where(~heads("arc", turn)).join(before, "arc", "left"), "tour")
        out = met.where("by is not null")
        stands = out.select("by.arc", "next", *[(F.col(name) + F.col(f"by.{name}")).alias(name) for name in weights])
        stay = left.where(heads("arc", turn) & ~takes).unionByName(met.where("by is null").select(*columns))
        rounds.append(out.select(*columns))
        left = cut(stay.unionByName(stands), "tour")
    rows = {row.arc: row for row in left.collect()}
    before = {row.next: arc for arc, row in rows.items()}
    sums, arc, total = [], before.get(NONE), [0] * len(weights)
    while arc is not None:
        total = [so_far + rows[arc][name] for so_far, name in zip(total, weights)]
        sums.append((arc, *total))
        arc = before.get(arc)
    found = spark.createDataFrame(sums, ", ".join(f"{name} long" for name in ["arc", *weights]))
    for out in reversed(rounds):
        later = found.select(F.col("arc").alias("next"), *[F.col(name).alias(f"{name}_") for name in weights])
        own = out.join(later, "next", "left")
        back = own.select("arc", *[(F.col(name) + F.coalesce(F.col(f"{name}_"), F.lit(0))).alias(name) for name in weights])
        found = cut(found.unionByName(back), "ranks")
    return found


def trie(turns: DataFrame, ids: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member (``conv_id``) and its ``depth``.  The
    other columns: the parent's ``conv_id``, members, children, leaves of the
    subtree, the characters that its members need not repeat, summed over the
    subtree, and a digest of the members that end here.  ``ids`` may name
    conversations without turns; they end at the root.

    A null turn comes first; a null role or text is empty.  Equal turn numbers
    are ordered by role and a hash of the text.  Rows without ``conv_id`` are left
    out.  Empty tables give no node.
    """
    begun = cut(prefixes(turns, turns.select("conv_id").limit(0) if ids is None else ids), "beginnings")
    nodes = begun.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("one_").alias("one_"), F.max("two_").alias("two_"), F.max("chars").alias("chars")
    )
    nodes = cut(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("one_"), F.col("two").alias("two_"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = cut(tour(nodes.join(parents, ["depth", "one_", "two_"], "left")), "nodes")
    leaf, saved = F.col("child").isNull().cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    none = F.lit(0).cast("long")
    entering = nodes.select((F.col("node") * 2).alias("arc"), F.col("after_entering").alias("next"), leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    leaving = nodes.select((F.col("node") * 2 + 1).alias("arc"), F.col("after_leaving").alias("next"), none.alias("n_leaves"), none.alias("saved_tokens"))
    sums = ranked(entering.unionByName(leaving), ["n_leaves", "saved_tokens"], few)
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    subtrees = sums.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(*[F.sum(F.col(name) * sign).alias(name) for name in ("n_leaves", "saved_tokens")])
    no_ids = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(subtrees, "node").join(joined_ids(begun), KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ids).alias("ends_sha256")
    )
