"""Packing, alignment and the conversation trie against plain versions, on rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import prefix_trie, sequence_packing, token_alignment, word_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
# Parts of odd texts: joined at random, they try white space, marks, special tokens and other scripts.
PARTS = ["a", "The", " ", "  ", "   ", "\n", "\t", "\r\n", "\r", "\x85", "\xa0", "\x00", "é", "é", "ΑΣ", "İ", "中", "😀", "'s", "'LL", "12", "½", "<|endoftext|>", "<s>", "<0x0A>", "▁", "ﬁ", "!", "...", "_", "　"]


@pytest.fixture(scope="module")
def odd_texts():
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(3000)]


def ids_of(coder, words):
    ids, starts = coder(words)
    return [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]


@needs_files
def test_word_by_word_ids_are_those_of_whole_texts(odd_texts):
    path = os.path.join(FOLDER, token_alignment.BYTE_LEVEL_FILE)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    coder, pieces = word_tokens.byte_level(path)
    for text, ids in zip(odd_texts, ids_of(coder, map(word_tokens.words_with_blanks, odd_texts))):
        assert ids == whole.encode(text, add_special_tokens=False).ids
        assert b"".join(pieces[i] for i in ids) == text.encode()

    path = os.path.join(FOLDER, token_alignment.PIECES_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    coder, pieces = word_tokens.pieces_model(path)
    for text, ids in zip(odd_texts, ids_of(coder, [word_tokens.words_with_blanks(f" {text}") for text in odd_texts])):
        if text and "▁" not in text:
            assert ids == model.encode(text)
        assert ("▁" in text) == (-1 in ids)

    path = os.path.join(FOLDER, sequence_packing.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    for text, ids in zip(odd_texts, ids_of(word_tokens.lower_case_words(path), map(word_tokens.words_between_spaces, odd_texts))):
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_galloping_finds_the_first_entry_not_below():
    pick = np.random.default_rng(2)
    for size in (1, 2, 3, 50, 999):
        longer = np.unique(pick.integers(0, 5000, 1000))
        keys = np.unique(pick.choice(np.arange(longer[-1] + 1), size))
        assert (token_alignment.gallop(keys, longer) == np.searchsorted(longer, keys)).all()


def test_windows_are_near_equal_and_hold_no_more_than_the_capacity():
    sizes = np.random.default_rng(3).integers(1, 1025, 900)
    window = sequence_packing.fit(sizes, 2048)
    sums = np.bincount(window, sizes)
    assert len(window) == len(sizes) and sums.max() <= 2048
    assert sizes.sum() > 0.97 * 2048 * len(sums) and sums.min() > 0.9 * sums.max()
    # Two windows of 7 can't hold three pieces of 4, so a third one opens.
    assert sorted(sequence_packing.fit(np.array([4, 4, 4]), 7)) == [0, 1, 2]


@needs_files
def test_packed_pieces_cover_each_document_once(spark, documents):
    path = os.path.join(FOLDER, sequence_packing.TOKENIZER_FILE)
    rows = sequence_packing.packed(documents, lambda: word_tokens.lower_case_words(path), capacity=64).collect()
    whole, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, row.ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, len(row.ids) // 4))
    expected = defaultdict(Counter)
    for row in documents.collect():
        ids = [*whole.encode(row.text or "", add_special_tokens=False).ids, sequence_packing.END]
        expected[row.doc_id][np.array(ids, np.int32).tobytes()] += 1
    for doc_id, texts in expected.items():
        (text, copies), = texts.items()
        own = Counter((start, bytes(ids)) for start, ids, _ in pieces[doc_id])
        assert set(own.values()) == {copies} and b"".join(ids for _, ids in sorted(own)) == text
        assert {tokens for _, _, tokens in pieces[doc_id]} == {len(text) // 4}
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == [sum(size for _, size in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(size for _, size in parts) <= 64
    assert sequence_packing.packed(documents.limit(0), lambda: word_tokens.lower_case_words(path)).count() == 0


def linked(a, b, bytes_a, bytes_b):
    """Groups and links of two token lists, found by their byte sets."""
    def ranges(ids, size):
        ends = np.cumsum([size(i) for i in ids]).tolist()
        return list(zip([0, *ends[:-1]], ends))

    own, other = ranges(a, bytes_a), ranges(b, bytes_b)
    cuts = sorted({end for _, end in own} & {end for _, end in other})
    groups, start = [], 0
    for stop in cuts:
        inside = [[i for i, (x, y) in zip(ids, places) if start <= x and y <= stop] for ids, places in ((a, own), (b, other))]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        start = stop
    links = [(i, j) for i, (x, y) in zip(a, own) for j, (u, v) in zip(b, other) if x < v and u < y]
    return len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""


@needs_files
def test_alignment_equals_that_of_all_token_pairs(spark, odd_texts):
    texts = [None, "", *odd_texts[:150], "the same line again", "the same line again", "word " * 300]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    rows = {row.doc_id: row for row in token_alignment.aligned(docs, lambda: token_alignment.remembered(FOLDER)).collect()}
    (_, pieces_a), (_, pieces_b) = token_alignment.remembered(FOLDER)
    whole = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.BYTE_LEVEL_FILE))
    whole.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECES_FILE))
    found, held = [], Counter()
    for text in texts:
        a = whole.encode(f" {text}", add_special_tokens=False).ids if text and "▁" not in text else []
        b = model.encode(text) if a else []
        groups, links, digest = linked(a, b, lambda i: len(pieces_a[i]), lambda i: len(pieces_b[i]))
        found.append((len(a), len(b), groups, digest, links))
        held.update(set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert len(rows) == len(texts)
    for i, (n_a, n_b, groups, digest, links) in enumerate(found):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, groups, len(links), digest)
        assert row.count_sum == sum(held[link] for link in links)
        assert row.n_best == sum(held[link] == most[link[0]] for link in links)
    assert token_alignment.aligned(docs.limit(0), lambda: token_alignment.remembered(FOLDER)).count() == 0


# Made-up chat turns: shared beginnings, a null turn, null fields, ties, repeated rows and a null id.
TURNS = [
    (c, turn, "user" if turn % 2 == 0 else "assistant", f"{'hello' if turn < c % 4 else c % 7} {turn}")
    for c in range(40) for turn in range(c % 6)
] + [(100, None, None, None), (100, 0, "user", "hello 0"), (101, 5, "b", "x"), (101, 5, "a", "y"), (101, 5, "a", "y"), (None, 0, "user", "lost")]


@pytest.mark.parametrize("few", [4, 20_000])
def test_trie_equals_one_built_in_memory(spark, few):
    schema = "conv_id long, turn long, role string, text string, node string, depth string"
    turns = spark.createDataFrame([(*row, "x", "y") for row in TURNS], schema)
    ids = spark.createDataFrame([(500,), (0,)], "conv_id long")
    members, turns_of = defaultdict(list), defaultdict(list)
    for c, turn, role, text in TURNS:
        if c is not None:
            turns_of[c].append((-1 if turn is None else turn, role or "", text or ""))
    for c in {*turns_of, 0, 500}:
        own = [turn[1:] for turn in sorted(turns_of[c])]
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append((c, depth == len(own)))
    expected = {}
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(longer) > len(other) and longer[: len(other)] == other for longer in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c, last in sorted(own) if last)
        parent = min(members[node[:-1]])[0] if node else None
        expected[min(own)[0], len(node)] = (parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    found = prefix_trie.trie(turns, ids, few).collect()
    assert {(row.conv_id, row.depth): tuple(row)[2:] for row in found} == expected and len(found) == len(expected)


def test_trie_of_no_conversations_has_no_node(spark):
    assert prefix_trie.trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_lists_of_ids_are_hashed_in_order(spark):
    turns = spark.range(0, 5000, 2).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    rows = {row.depth: row for row in prefix_trie.trie(turns).collect()}
    assert rows[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(0, 5000, 2))).encode()).hexdigest()
    assert (rows[0].saved_tokens, rows[1].n_convs) == (2499 * 2, 2500)
